WITH shapes AS (SELECT zcta5ce10 AS shape_id, rings FROM zones),
surfaces AS (
    SELECT shape_id AS zip_code, 6371 * 6371 * fsum(radians(x2 - x1) * (sin(radians(y1)) + sin(radians(y2))) / 2) AS km2
    FROM {{shape_edges}} GROUP BY 1
),
rates AS (
    SELECT zip_code, coalesce(n, 0) AS incidents, population, coalesce(km2, 0) AS area_km2,
           if(population > 0, 1000 * coalesce(n, 0) / population, NULL) AS per_1000,
           if(km2 > 0, coalesce(n, 0) / km2, NULL) AS per_km2
    FROM (SELECT zcta5ce10 AS zip_code, CAST(sum(population) AS BIGINT) AS population FROM zones GROUP BY 1)
    LEFT JOIN surfaces USING (zip_code)
    LEFT JOIN (SELECT zip_code, count(*) AS n FROM incidents GROUP BY 1) USING (zip_code)
)
SELECT *, CAST(if(per_1000 > 0,
                  1 + 5 * (rank() OVER (PARTITION BY per_1000 > 0 ORDER BY per_1000) - 1)
                      // count(*) OVER (PARTITION BY per_1000 > 0),
                  0) AS INTEGER) AS rate_class
FROM rates
