WITH daily AS (
    SELECT zip_code, occurred_on, count(*) AS n, min(occurred_on) OVER (PARTITION BY zip_code) AS first_on
    FROM {{timed_incidents}} WHERE occurred_on IS NOT NULL GROUP BY zip_code, occurred_on
)
SELECT d.zip_code, d.occurred_on, d.n AS incidents, coalesce(sum(e.n), 0) / 28 AS baseline
FROM daily d
LEFT JOIN daily e ON d.zip_code = e.zip_code AND e.occurred_on BETWEEN d.occurred_on - 28 AND d.occurred_on - 1
WHERE d.n >= 3 AND d.occurred_on - d.first_on >= 28
GROUP BY d.zip_code, d.occurred_on, d.n
HAVING d.n > baseline + 3 * sqrt(baseline)
