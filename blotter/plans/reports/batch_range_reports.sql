WITH requests AS {{read_requests}},
figures AS (
    SELECT request_id, count(*) AS matches, min(occurred_at) AS first_at, max(occurred_at) AS last_at
    FROM requests JOIN {{timed_incidents}}
      ON occurred_at BETWEEN start_at AND end_at AND x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max
    WHERE is_valid
    GROUP BY request_id
)
SELECT request_id, if(is_valid, 'ok', 'rejected') AS status, if(is_valid, coalesce(matches, 0), NULL) AS matches,
       first_at, last_at
FROM requests LEFT JOIN figures USING (request_id)
