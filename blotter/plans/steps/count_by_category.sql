SELECT primary_type, count(*) AS count FROM incidents GROUP BY primary_type
