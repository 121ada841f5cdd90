WITH RECURSIVE pairs AS {{duplicate_reports}},
links AS (SELECT id_a AS a, id_b AS b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reach(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON other = a)
SELECT id, min(other) AS keep_id, count(*) AS group_size FROM reach GROUP BY id
