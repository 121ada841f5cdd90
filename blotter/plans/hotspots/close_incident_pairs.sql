-- Every pair of same-type incidents with different ids, at most 400 metres and 14 days apart.
WITH events AS (
    SELECT DISTINCT id, primary_type, x, y, epoch(occurred_at) AS second FROM {{timed_incidents}}
    WHERE abs(x) <= 180 AND abs(y) <= 90
)
SELECT a.primary_type, a.id AS id_a, b.id AS id_b, abs(a.second - b.second) / 86400 AS days,
       a.x = b.x AND a.y = b.y AS same_point,
       12742000 * asin(sqrt(least(1, sin(radians(b.y - a.y) / 2) ^ 2
           + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2))) AS metres
FROM events a JOIN events b
  ON a.primary_type = b.primary_type AND a.id < b.id AND b.second BETWEEN a.second - 1209600 AND a.second + 1209600
WHERE metres <= 400
