WITH reports AS (
    SELECT id, x, y, primary_type, occurred_at,
           nullif(translate(trim(case_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               '') AS case_key
    FROM {{timed_incidents}}
),
matches AS (
    SELECT a.id AS id_a, b.id AS id_b, true AS by_case FROM reports a JOIN reports b USING (case_key) WHERE a.id < b.id
    UNION ALL
    SELECT a.id, b.id, false FROM reports a JOIN reports b USING (x, y, primary_type)
    WHERE a.id < b.id AND abs(epoch(a.occurred_at) - epoch(b.occurred_at)) <= 1800
)
SELECT id_a, id_b, bool_or(by_case) AS same_case, bool_or(NOT by_case) AS same_scene FROM matches GROUP BY id_a, id_b
