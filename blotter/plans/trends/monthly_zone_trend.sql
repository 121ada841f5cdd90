WITH counts AS (
    SELECT zip_code, date_trunc('month', occurred_at) AS first_at, count(*) AS n
    FROM {{timed_incidents}} WHERE occurred_at IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT zip_code, unnest(generate_series(min(first_at), max(first_at), INTERVAL 1 MONTH)) AS first_at FROM counts
    GROUP BY zip_code
),
series AS (
    SELECT zip_code, CAST(first_at AS DATE) AS month_start, coalesce(n, 0) AS incidents,
           CAST(sum(coalesce(n, 0)) OVER (by_zone ROWS 11 PRECEDING) AS BIGINT) AS trailing_12,
           lag(coalesce(n, 0), 12) OVER by_zone AS year_before
    FROM months LEFT JOIN counts USING (zip_code, first_at)
    WINDOW by_zone AS (PARTITION BY zip_code ORDER BY first_at)
)
SELECT *, (incidents - year_before) / nullif(year_before, 0) AS growth FROM series
