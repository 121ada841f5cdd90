SELECT primary_type, count(*) AS count
FROM {{timed_incidents}}
WHERE occurred_on BETWEEN DATE '2018-03-15' AND DATE '2019-03-15'
GROUP BY primary_type
