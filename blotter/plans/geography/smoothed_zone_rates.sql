WITH rates AS (
    SELECT zip_code, incidents, population, incidents / population AS rate,
           sum(incidents) OVER () / sum(population) OVER () AS overall
    FROM (SELECT zip_code, count(*) AS incidents FROM incidents GROUP BY zip_code)
    JOIN (SELECT zcta5ce10 AS zip_code, CAST(sum(population) AS BIGINT) AS population FROM zones GROUP BY 1)
        USING (zip_code)
    WHERE population > 0
), spread AS (
    SELECT *, greatest(0, sum(population * (rate - overall) ^ 2) OVER () / sum(population) OVER ()
                          - overall / avg(population) OVER ()) AS variance
    FROM rates
)
SELECT zip_code, incidents, population, 1000 * rate AS per_1000,
       variance / (variance + overall / population) AS own_weight,
       1000 * (own_weight * rate + (1 - own_weight) * overall) AS smoothed_per_1000
FROM spread
