SELECT id, x, y FROM incidents WHERE x BETWEEN -87.64 AND -87.61 AND y BETWEEN 41.87 AND 41.90
