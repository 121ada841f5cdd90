WITH measured AS (
    SELECT s.x, s.y, premises_id, kind, incidents,
           12742000 * asin(sqrt(least(1, sin(radians(p.y - s.y) / 2) ^ 2
               + cos(radians(s.y)) * cos(radians(p.y)) * sin(radians(p.x - s.x) / 2) ^ 2))) AS distance_m
    FROM {{incident_sites}} s
    JOIN premises p ON kind IN ('bar', 'school', 'station') AND abs(p.x) <= 180 AND abs(p.y) <= 90
)
SELECT x, y, CAST(row_number() OVER (PARTITION BY x, y ORDER BY distance_m, premises_id) AS INTEGER) AS nearness,
       premises_id, kind, distance_m, incidents
FROM measured
QUALIFY nearness <= 3
