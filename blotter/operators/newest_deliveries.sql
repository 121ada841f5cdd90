-- Each id's delivery with the latest update time.
SELECT * FROM {{typed_feed}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, received_at DESC, row_id DESC) = 1
