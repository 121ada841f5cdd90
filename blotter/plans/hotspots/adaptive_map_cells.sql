WITH placed AS (
    SELECT x, y, CAST(depth AS INTEGER) AS depth,
           CAST(floor((x + 180) / 360 * 2 ^ depth) AS INTEGER) AS cell_x,
           CAST(floor((y + 90) / 180 * 2 ^ depth) AS INTEGER) AS cell_y
    FROM (SELECT x, y, unnest(range(21)) AS depth FROM incidents WHERE x >= -180 AND x < 180 AND y >= -90 AND y < 90)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY depth, cell_x, cell_y) AS n FROM placed)
SELECT DISTINCT depth, cell_x, cell_y, n AS incidents
FROM counted
WHERE n <= 100 OR depth = 20
QUALIFY depth = min(depth) OVER (PARTITION BY x, y)
