WITH events AS (
    SELECT id, primary_type, x, y, occurred_on FROM {{timed_incidents}}
    WHERE abs(x) <= 180 AND abs(y) <= 90 AND id IS NOT NULL AND primary_type IS NOT NULL AND occurred_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, primary_type ORDER BY occurred_at, x, y) = 1
), pairs AS (
    SELECT a.primary_type, a.id, abs(a.occurred_on - b.occurred_on) <= 7 AS soon,
           abs(floor(a.x * 1000) - floor(b.x * 1000)) <= 1 AND abs(floor(a.y * 1000) - floor(b.y * 1000)) <= 1 AS near
    FROM events a LEFT JOIN events b ON a.primary_type = b.primary_type AND a.id < b.id
)
SELECT primary_type, count(DISTINCT id) AS incidents,
       CAST(count(*) FILTER (soon) AS DOUBLE) AS close_in_time,
       CAST(count(*) FILTER (near) AS DOUBLE) AS close_in_space,
       CAST(count(*) FILTER (near AND soon) AS DOUBLE) AS close_in_both,
       close_in_space * close_in_time / nullif(count(soon), 0) AS expected,
       close_in_both / nullif(expected, 0) AS ratio
FROM pairs GROUP BY primary_type
