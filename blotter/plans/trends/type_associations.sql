WITH items AS (
    SELECT DISTINCT block, date_trunc('month', occurred_at) AS first_at, primary_type FROM {{timed_incidents}}
    WHERE occurred_at IS NOT NULL AND block IS NOT NULL AND primary_type IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY primary_type) AS holding FROM items)
SELECT a.primary_type AS type_a, b.primary_type AS type_b, count(*) AS baskets, count(*) / a.holding AS confidence,
       count(*) / a.holding * (SELECT count(DISTINCT (block, first_at)) FROM items) / b.holding AS lift
FROM counted a JOIN counted b USING (block, first_at)
WHERE a.primary_type != b.primary_type
GROUP BY a.primary_type, b.primary_type, a.holding, b.holding
