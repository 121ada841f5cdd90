SELECT CAST(zoom AS INTEGER) AS zoom,
       CAST(floor(2 ^ zoom * (x + 180) / 360) AS INTEGER) AS tile_x,
       CAST(floor(2 ^ zoom * (1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2) AS INTEGER) AS tile_y,
       count(*) AS incidents, count(*) FILTER (arrest = 'true') AS arrests
FROM (SELECT x, y, arrest, unnest(range(6, 17)) AS zoom FROM incidents WHERE x >= -180 AND x < 180 AND abs(y) <= 85)
GROUP BY 1, 2, 3
