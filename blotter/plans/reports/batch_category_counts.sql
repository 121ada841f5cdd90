SELECT request_id, primary_type, count(*) AS count
FROM {{read_requests}} JOIN {{timed_incidents}} ON occurred_on BETWEEN start_at AND end_at
GROUP BY request_id, primary_type
