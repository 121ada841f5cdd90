SELECT request_id, id, row_id, received_at, case_number
FROM {{read_requests}} JOIN {{typed_feed}}
  ON occurred_at BETWEEN start_at AND end_at AND px BETWEEN x_min AND x_max AND py BETWEEN y_min AND y_max
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY request_id, id ORDER BY received_at, row_id) = 1
