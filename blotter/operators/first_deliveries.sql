-- Each id's delivery that arrived first.
SELECT * FROM {{typed_feed}} QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, row_id) = 1
