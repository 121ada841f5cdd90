SELECT row_id, if(py IS NULL, NULL, px) AS x, if(px IS NULL, NULL, py) AS y FROM {{typed_feed}}
