WITH occupied AS (
    SELECT CAST(floor(x * 200) AS INTEGER) AS cell_x, CAST(floor(y * 200) AS INTEGER) AS cell_y,
           CAST(sum(incidents) AS BIGINT) AS c
    FROM {{incident_sites}} GROUP BY 1, 2
),
around AS (
    SELECT DISTINCT CAST(cell_x + step // 3 - 1 AS INTEGER) AS cell_x, CAST(cell_y + step % 3 - 1 AS INTEGER) AS cell_y
    FROM (SELECT *, unnest(range(9)) AS step FROM occupied)
),
study AS (
    SELECT cell_x, cell_y, coalesce(c, 0) AS own, count(*) OVER () AS n, avg(own) OVER () AS m,
           stddev_pop(own) OVER () AS s
    FROM around LEFT JOIN occupied USING (cell_x, cell_y)
),
sums AS (
    SELECT a.*, count(*) AS w, CAST(sum(b.own) AS BIGINT) AS nearby
    FROM study a
    JOIN study b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, own AS incidents, nearby,
       (nearby - m * w) / nullif(s * sqrt(w * (n - w) / (n - 1)), 0) AS z_score,
       coalesce(z_score >= 1.96, false) AS is_hot
FROM sums
