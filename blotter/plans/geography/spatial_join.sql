WITH points AS (SELECT id, case_number, x, y FROM incidents),
shapes AS (SELECT premises_id AS shape_id, kind, rings FROM premises)
SELECT shape_id AS premises_id, kind, id, case_number, x, y
FROM points JOIN {{covering_shapes}} USING (x, y) JOIN shapes USING (shape_id)
