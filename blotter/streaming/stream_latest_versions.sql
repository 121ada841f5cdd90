SELECT id, row_id, date_text, primary_type, arrest, updated_on, deliveries, first_received_at
FROM {{newest_deliveries}}
JOIN (
    SELECT id, count(*) AS deliveries, min(received_at) AS first_received_at FROM incident_feed GROUP BY id
) USING (id)
