WITH opened AS (SELECT id, received_at AS opened_at FROM {{first_deliveries}} WHERE arrest = 'false')
SELECT o.id, opened_at, row_id AS arrest_row_id, received_at AS arrest_seen_at,
       CASE WHEN row_id IS NOT NULL THEN 'arrested'
            WHEN (SELECT max(received_at) FROM incident_feed) > opened_at + INTERVAL 30 DAY THEN 'expired'
            ELSE 'open' END AS status
FROM opened o
LEFT JOIN incident_feed f ON o.id = f.id AND arrest = 'true' AND received_at <= opened_at + INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY received_at, row_id) = 1
