WITH points AS (SELECT row_id, px AS x, py AS y FROM {{typed_feed}} WHERE abs(px) <= 180 AND abs(py) <= 90),
shapes AS (SELECT zone_id AS shape_id, rings FROM zones),
lost AS MATERIALIZED (SELECT * FROM points ANTI JOIN {{covering_shapes}} USING (x, y)),
along AS (
    SELECT *,
           least(1, greatest(0,
               ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0))) AS t
    FROM lost JOIN {{shape_edges}}
      ON x BETWEEN least(x1, x2) - 0.06 AND greatest(x1, x2) + 0.06
     AND y BETWEEN least(y1, y2) - 0.06 AND greatest(y1, y2) + 0.06
),
tied AS (
    SELECT row_id, shape_id, sqrt((x - x1 - t * (x2 - x1)) ^ 2 + (y - y1 - t * (y2 - y1)) ^ 2) AS gap FROM along
    QUALIFY gap <= min(gap) OVER (PARTITION BY row_id) + 1e-12
),
nearest AS (
    SELECT row_id, min(shape_id) AS zone_id, min(gap) AS distance FROM tied GROUP BY row_id HAVING distance <= 0.05
)
SELECT row_id, zone_id, zcta5ce10 AS zip_code, distance
FROM lost LEFT JOIN nearest USING (row_id) LEFT JOIN zones USING (zone_id)
