SELECT row_id, id, px AS x, py AS y, px IS NOT NULL AND py IS NOT NULL AS has_point,
       TRY_CAST(regexp_extract(community_area, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS community_area,
       TRY_CAST(regexp_extract(x_coordinate, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS x_coordinate,
       y_coordinate, occurred_at, CAST(occurred_at AS DATE) AS occurred_on, updated_at
FROM {{typed_feed}}
