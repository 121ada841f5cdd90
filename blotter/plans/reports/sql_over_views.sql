SELECT zip_code, zone_name, count(*) AS incidents
FROM {{timed_incidents}} JOIN (
    SELECT zcta5ce10 AS zip_code, min(zone_name) AS zone_name FROM zones GROUP BY 1
) USING (zip_code)
WHERE location_description = 'GROCER''S SHOP' AND occurred_year BETWEEN 2010 AND 2019
GROUP BY zip_code, zone_name
