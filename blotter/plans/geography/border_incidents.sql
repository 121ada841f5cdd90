WITH shapes AS (SELECT zone_id AS shape_id, rings FROM zones),
along AS (
    SELECT *,
           least(1, greatest(0,
               ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0))) AS t
    FROM {{incident_sites}} JOIN {{shape_edges}}
      ON x BETWEEN least(x1, x2) - 0.001 AND greatest(x1, x2) + 0.001
     AND y BETWEEN least(y1, y2) - 0.001 AND greatest(y1, y2) + 0.001
),
near AS (
    SELECT DISTINCT x, y, true AS is_near FROM along
    WHERE sqrt((x - x1 - t * (x2 - x1)) ^ 2 + (y - y1 - t * (y2 - y1)) ^ 2) <= 0.0003
)
SELECT zip_code, count(*) AS incidents, count(is_near) AS near_border, count(is_near) / count(*) AS share
FROM incidents LEFT JOIN near USING (x, y)
WHERE abs(x) <= 180 AND abs(y) <= 90
GROUP BY zip_code
