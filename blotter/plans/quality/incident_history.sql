WITH kept AS (
    SELECT *, [primary_type, description, arrest] AS state FROM {{typed_feed}}
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY received_at DESC, row_id DESC) = 1
),
starts AS (SELECT * FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at))
SELECT id, CAST(row_number() OVER versions AS INTEGER) AS version_no, primary_type, description, arrest,
       updated_at AS valid_from, lead(updated_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY id ORDER BY updated_at)
