SELECT x, y, case_number, strftime(occurred_at, '%m/%d/%Y %I:%M:%S %p') AS crime_timestamp
FROM {{timed_incidents}}
WHERE occurred_at BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2010-01-01'
  AND x BETWEEN -87.64 AND -87.61 AND y BETWEEN 41.87 AND 41.90
