WITH near AS (
    SELECT premises_id, kind, incidents, arrests,
           12742000 * asin(sqrt(least(1, sin(radians(s.y - p.y) / 2) ^ 2
               + cos(radians(p.y)) * cos(radians(s.y)) * sin(radians(s.x - p.x) / 2) ^ 2))) AS metres
    FROM (SELECT * FROM premises WHERE abs(x) <= 180 AND abs(y) <= 90) p
    LEFT JOIN {{incident_sites}} s ON s.y BETWEEN p.y - 0.002 AND p.y + 0.002
)
SELECT premises_id, kind,
       CAST(sum(if(metres <= 50, incidents, 0)) AS BIGINT) AS within_50,
       CAST(sum(if(metres <= 200, incidents, 0)) AS BIGINT) AS within_200,
       CAST(sum(if(metres <= 200, arrests, 0)) AS BIGINT) AS arrests_200
FROM near
GROUP BY premises_id, kind
