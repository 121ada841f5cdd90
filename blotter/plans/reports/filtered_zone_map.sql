WITH by_type AS (
    SELECT zip_code, primary_type, count(*) AS n FROM {{timed_incidents}}
    WHERE occurred_on BETWEEN DATE '2018-03-15' AND DATE '2019-03-15' AND x BETWEEN -87.8 AND -87.6
      AND y BETWEEN 41.7 AND 41.9
    GROUP BY zip_code, primary_type
)
SELECT zone_id, zip_code, CAST(sum(n) AS BIGINT) AS total_crimes,
       first(primary_type ORDER BY n DESC, primary_type) FILTER (primary_type IS NOT NULL) AS top_type,
       coalesce(max(n) FILTER (primary_type IS NOT NULL), 0) AS top_count
FROM by_type JOIN zones ON zip_code = zcta5ce10
GROUP BY zone_id, zip_code
