WITH points AS {{split_lines}},
shapes AS (SELECT zone_id AS shape_id, zcta5ce10, rings FROM zones)
SELECT TRY_CAST(regexp_extract(f[1], '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS id, f[2] AS case_number,
       f[3] AS date_text,
       f[6] AS primary_type, f[7] AS description, f[9] AS arrest, x, y, zcta5ce10 AS zip_code
FROM points JOIN {{covering_shapes}} USING (x, y) JOIN shapes USING (shape_id)
