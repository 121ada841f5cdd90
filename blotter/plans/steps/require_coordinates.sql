SELECT row_id, px AS x, py AS y FROM {{typed_feed}} WHERE px IS NOT NULL AND py IS NOT NULL
