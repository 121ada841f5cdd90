WITH cells AS (
    SELECT x, y, CAST(floor((x + 180) / 360 * 2 ^ 26) AS BIGINT) AS across,
           CAST(floor((y + 90) / 360 * 2 ^ 26) AS BIGINT) AS up
    FROM {{incident_sites}}
), places AS (
    SELECT x, y, list_sum([((across >> b) % 2 + 2 * ((up >> b) % 2)) << (2 * b) FOR b IN range(27)]) AS place FROM cells
), members AS (
    SELECT x, y, least((row_number() OVER (ORDER BY place, x, y) - 1) // 8, count(*) OVER () // 8 - 1) AS run
    FROM places
), centres AS (
    SELECT run, median(x) AS mid_x, median(y) AS mid_y FROM members WHERE run >= 0 GROUP BY run
), runs AS (
    SELECT run, mid_x, mid_y, count(*) AS addresses,
           100 * CAST(ceil(max(2 * 6371000 * asin(sqrt(least(1, sin(radians(mid_y - y) / 2) ^ 2
               + cos(radians(y)) * cos(radians(mid_y)) * sin(radians(mid_x - x) / 2) ^ 2)))) / 100) AS BIGINT) AS within_m
    FROM members JOIN centres USING (run) GROUP BY ALL HAVING within_m <= 5000
)
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, primary_type, arrest, mid_x AS x, mid_y AS y,
       addresses, within_m
FROM {{timed_incidents}} LEFT JOIN members USING (x, y) LEFT JOIN runs USING (run)
