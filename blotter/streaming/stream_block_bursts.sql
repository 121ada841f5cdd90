WITH marked AS (
    SELECT block, primary_type, received_at, row_id,
           received_at > lag(received_at) OVER (PARTITION BY block ORDER BY received_at,
               row_id) + INTERVAL 48 HOUR AS starts
    FROM {{first_deliveries}} WHERE block IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY block ORDER BY received_at, row_id) AS burst FROM marked
)
SELECT block, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS incidents,
       CAST(count(DISTINCT primary_type) AS INTEGER) AS type_count
FROM numbered
GROUP BY block, burst
HAVING count(*) >= 2
