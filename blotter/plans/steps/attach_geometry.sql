SELECT zone_id, zip_code, total_crimes, CAST(coalesce(len(flatten(rings)), 0) AS INTEGER) AS vertex_count
FROM {{count_by_zone}} JOIN zones ON zip_code = zcta5ce10
