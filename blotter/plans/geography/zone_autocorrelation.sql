WITH counts AS (
    SELECT zip_code, count(*) AS n, avg(count(*)) OVER () AS m, var_pop(count(*)) OVER () AS v
    FROM incidents WHERE zip_code IN (SELECT zcta5ce10 FROM zones) GROUP BY zip_code
),
vertices AS (SELECT zcta5ce10 AS zip_code, unnest(flatten(rings)) AS vertex FROM zones),
pairs AS (
    SELECT DISTINCT a.zip_code, b.zip_code AS other FROM vertices a JOIN vertices b USING (vertex)
    WHERE a.zip_code != b.zip_code
),
around AS (
    SELECT pairs.zip_code, count(*) AS k, avg(n) AS neighbour_mean FROM pairs JOIN counts ON other = counts.zip_code
    GROUP BY 1
)
SELECT zip_code, n AS incidents, CAST(coalesce(k, 0) AS INTEGER) AS neighbours, neighbour_mean,
       (n - m) * (neighbour_mean - m) / nullif(v, 0) AS local_i,
       CASE WHEN k > 0 THEN if(n > m, 'H', 'L') || if(neighbour_mean > m, 'H', 'L') END AS pattern
FROM counts LEFT JOIN around USING (zip_code)
