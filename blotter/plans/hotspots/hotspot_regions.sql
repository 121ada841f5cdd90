WITH RECURSIVE busy AS (
    SELECT CAST(floor(x * 400) AS INTEGER) AS cell_x, CAST(floor(y * 400) AS INTEGER) AS cell_y,
           CAST(sum(incidents) AS BIGINT) AS n
    FROM {{incident_sites}} GROUP BY 1, 2
    QUALIFY n >= 2 * avg(n) OVER ()
),
reach(cell_x, cell_y, origin) AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] FROM busy
    UNION
    SELECT b.cell_x, b.cell_y, origin FROM reach a
    JOIN busy b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
)
SELECT region[1] AS region_x, region[2] AS region_y, count(*) AS cells, CAST(sum(n) AS BIGINT) AS incidents,
       max(n) AS peak
FROM (SELECT cell_x, cell_y, min(origin) AS region FROM reach GROUP BY ALL) JOIN busy USING (cell_x, cell_y)
GROUP BY region
