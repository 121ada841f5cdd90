SELECT CAST(grouping(zip_code, primary_type, occurred_year) AS INTEGER) AS totalled, zip_code, primary_type,
       occurred_year,
       count(*) AS incidents, count(*) FILTER (arrest = 'true') AS arrests, count(DISTINCT case_number) AS cases
FROM {{timed_incidents}}
GROUP BY CUBE (zip_code, primary_type, occurred_year)
HAVING count(*) > 0
