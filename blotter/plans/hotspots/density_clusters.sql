WITH RECURSIVE places AS (SELECT [x, y] AS place, * FROM {{incident_sites}}),
near AS (
    SELECT a.place, b.place AS other, b.incidents
    FROM places a JOIN places b ON b.y BETWEEN a.y - 0.0005 AND a.y + 0.0005
    WHERE 12742000 * asin(sqrt(least(1, sin(radians(b.y - a.y) / 2) ^ 2
        + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2))) <= 50
),
cores AS (SELECT place FROM near GROUP BY place HAVING sum(incidents) >= 10),
reach(place, origin) AS (
    SELECT place, place FROM cores
    UNION
    SELECT other, origin FROM reach JOIN cores USING (place) JOIN near USING (place)
),
names AS (SELECT place, min(origin) AS name FROM reach GROUP BY place)
SELECT x, y, incidents,
       CASE WHEN place IN (SELECT place FROM cores) THEN 'core' WHEN name IS NULL
            THEN 'noise' ELSE 'border' END AS point_role,
       name[1] AS cluster_x, name[2] AS cluster_y
FROM places LEFT JOIN names USING (place)
