WITH used AS (
    SELECT zip_code, arrest = 'true' AS arrested,
           avg(CAST(arrest = 'true' AS INTEGER)) OVER (PARTITION BY primary_type) AS type_rate
    FROM incidents WHERE arrest IN ('true', 'false')
)
SELECT zip_code, count(*) AS incidents, count(*) FILTER (arrested) AS arrests, arrests / count(*) AS arrest_rate,
       fsum(type_rate) AS expected_arrests, arrests / nullif(expected_arrests, 0) AS ratio
FROM used
GROUP BY zip_code
