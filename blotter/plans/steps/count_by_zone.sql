SELECT zip_code, count(*) AS total_crimes FROM incidents GROUP BY zip_code
