SELECT row_id, received_at, id, case_number, updated_on
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (row_id, received_at, id))) AS texts FROM incident_feed)
QUALIFY row_number() OVER (PARTITION BY id, texts ORDER BY received_at, row_id) = 1
