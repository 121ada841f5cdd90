SELECT request_id, CAST(start_at AS DATE) AS start_on, CAST(end_at AS DATE) AS end_on,
       count(occurred_on) AS last_day_incidents
FROM {{read_requests}} LEFT JOIN {{timed_incidents}} ON occurred_on = end_at
GROUP BY ALL
