WITH shapes AS (SELECT zone_id AS shape_id, rings FROM zones),
edges AS {{shape_edges}},
vertices AS (SELECT DISTINCT shape_id, x1, y1 FROM edges),
segments AS (SELECT shape_id, x1, y1, x2, y2 FROM edges UNION SELECT shape_id, x2, y2, x1, y1 FROM edges),
touching AS (
    SELECT a.shape_id AS zone_a, b.shape_id AS zone_b, count(*) AS shared_vertices
    FROM vertices a JOIN vertices b USING (x1, y1) WHERE zone_a < zone_b GROUP BY ALL
),
bordering AS (
    SELECT a.shape_id AS zone_a, b.shape_id AS zone_b, sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) / 2 AS border
    FROM segments a JOIN segments b USING (x1, y1, x2, y2) GROUP BY ALL
)
SELECT zone_a, zone_b, shared_vertices, coalesce(border, 0) AS shared_length
FROM touching LEFT JOIN bordering USING (zone_a, zone_b)
