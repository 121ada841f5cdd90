WITH points AS (SELECT row_id, id, px AS x, py AS y FROM {{typed_feed}}),
shapes AS (SELECT zone_id AS shape_id, zcta5ce10, rings FROM zones)
SELECT row_id, shape_id AS zone_id, id, x, y, zcta5ce10 AS zip_code
FROM points JOIN {{covering_shapes}} USING (x, y) JOIN shapes USING (shape_id)
