WITH points AS (SELECT premises_id, x, y FROM premises WHERE isfinite(x) AND isfinite(y)),
shapes AS (SELECT area_id AS shape_id, area_code, rings FROM areas WHERE layer = 'district')
SELECT premises_id, shape_id AS area_id, area_code, x AS point_x, y AS point_y
FROM (SELECT premises_id FROM premises)
LEFT JOIN points USING (premises_id)
LEFT JOIN {{covering_shapes}} USING (x, y)
LEFT JOIN shapes USING (shape_id)
