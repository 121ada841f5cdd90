WITH points AS (SELECT id, arrest, px AS x, py AS y FROM {{newest_deliveries}}),
shapes AS (SELECT zone_id AS shape_id, zcta5ce10, rings FROM zones)
SELECT zcta5ce10 AS zip_code, count(DISTINCT id) AS total_crimes, count(DISTINCT id) FILTER (arrest = 'true') AS arrests
FROM points JOIN {{covering_shapes}} USING (x, y) JOIN shapes USING (shape_id)
GROUP BY zcta5ce10
