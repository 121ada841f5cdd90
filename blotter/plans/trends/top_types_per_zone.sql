SELECT zip_code, CAST(row_number() OVER (PARTITION BY zip_code ORDER BY n DESC, primary_type) AS INTEGER) AS type_rank,
       primary_type, n AS incidents, n / sum(n) OVER (PARTITION BY zip_code) AS zone_share,
       zone_share / (sum(n) OVER (PARTITION BY primary_type) / sum(n) OVER ()) AS location_quotient
FROM (SELECT zip_code, primary_type, count(*) AS n FROM incidents WHERE primary_type IS NOT NULL GROUP BY ALL)
QUALIFY type_rank <= 5
