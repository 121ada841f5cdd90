SELECT CAST(occurred_at AS DATE) - CAST(back AS INTEGER) AS window_start, primary_type, count(*) AS count
FROM (
    SELECT *, unnest(range(7)) AS back
    FROM (
        SELECT DISTINCT id, occurred_at, primary_type FROM {{typed_feed}}
        WHERE received_at BETWEEN occurred_at AND occurred_at + INTERVAL 7 DAY
    )
)
GROUP BY 1, 2
