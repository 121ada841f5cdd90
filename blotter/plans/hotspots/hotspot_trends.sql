WITH yearly AS (
    SELECT CAST(floor(x * 200) AS INTEGER) AS cell_x, CAST(floor(y * 200) AS INTEGER) AS cell_y, occurred_year,
           count(*) AS n
    FROM {{timed_incidents}}
    WHERE abs(x) <= 180 AND abs(y) <= 90 AND occurred_year IS NOT NULL
    GROUP BY ALL
), covered AS (
    SELECT occurred_year AS covered_year FROM yearly GROUP BY 1
    QUALIFY sum(n) >= 0.1 * sum(sum(n) ^ 2) OVER () / sum(sum(n)) OVER ()
), counts AS (
    SELECT cell_x, cell_y, coalesce(covered_year, (SELECT min(covered_year) FROM covered)) AS occurred_year, sum(n) AS n
    FROM yearly ASOF LEFT JOIN covered ON yearly.occurred_year >= covered_year
    GROUP BY 1, 2, 3
), calendar AS (
    SELECT cell_x, cell_y, sum(n) AS incidents,
           unnest((SELECT list(DISTINCT occurred_year) FROM counts)) AS occurred_year
    FROM counts GROUP BY cell_x, cell_y
), shares AS (
    SELECT *, coalesce(n, 0) / sum(n) OVER (PARTITION BY occurred_year) AS share
    FROM calendar LEFT JOIN counts USING (cell_x, cell_y, occurred_year)
), compared AS (
    SELECT cell_x, cell_y, a.incidents, a.occurred_year, count(*) AS years, count(*) FILTER (a.share = b.share) AS tied,
           sum(if(b.occurred_year < a.occurred_year, sign(a.share - b.share), 0)) AS ups
    FROM shares a JOIN shares b USING (cell_x, cell_y)
    GROUP BY ALL
), tested AS (
    SELECT cell_x, cell_y, incidents, sum(ups) AS balance,
           sum((years - 1) * (2 * years + 5) - (tied - 1) * (2 * tied + 5)) / 18 AS variance
    FROM compared GROUP BY ALL
)
SELECT cell_x, cell_y, CAST(incidents AS BIGINT) AS incidents,
       if(variance > 0, (balance - sign(balance)) / sqrt(variance), 0) AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'rising' WHEN z_score <= -1.96 THEN 'falling' ELSE 'steady' END AS trend
FROM tested
