WITH points AS (
    SELECT x, y, unnest(['beat', 'district', 'ward', 'community']) AS layer,
           unnest([beat, district, ward, CAST(community_area AS VARCHAR)]) AS reported_code
    FROM incidents
),
shapes AS (SELECT area_id AS shape_id, layer, area_code, rings FROM areas),
cover AS (
    SELECT x, y, layer, list(area_code) AS codes FROM {{covering_shapes}} JOIN shapes USING (shape_id) GROUP BY ALL
)
SELECT layer, reported_code,
       CASE WHEN reported_code IS NULL THEN 'missing' WHEN codes IS NULL THEN 'uncovered'
            WHEN list_contains(codes, reported_code) THEN 'agrees' ELSE 'differs' END AS status,
       count(*) AS incidents
FROM points LEFT JOIN cover USING (x, y, layer)
GROUP BY 1, 2, 3
