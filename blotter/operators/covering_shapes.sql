-- Which of the including query's shapes(shape_id, rings) cover each of its distinct points(x, y).
WITH edges AS {{shape_edges}},
boxes AS (
    SELECT shape_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north FROM edges GROUP BY ALL
),
near AS MATERIALIZED (
    SELECT x, y, shape_id
    FROM (SELECT DISTINCT x, y FROM points) JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
)
SELECT x, y, shape_id
FROM near JOIN edges USING (shape_id)
WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY x, y, shape_id
HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER ((y1 > y) != (y2 > y) AND x - x1 < (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
