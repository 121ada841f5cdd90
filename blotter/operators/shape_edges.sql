-- The edges of the including query's relation shapes(shape_id, rings).
SELECT shape_id, e[1].x AS x1, e[1].y AS y1, e[2].x AS x2, e[2].y AS y2
FROM (
    SELECT shape_id, unnest([[ring[i], ring[i + 1]] FOR i IN range(1, len(ring))]) AS e
    FROM (SELECT shape_id, unnest(rings) AS ring FROM shapes)
)
