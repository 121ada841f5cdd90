WITH timed AS (SELECT district, occurred_at FROM {{timed_incidents}} WHERE occurred_at IS NOT NULL),
slots AS (
    SELECT district, total, CAST(slot // 24 + 1 AS INTEGER) AS day_of_week, CAST(slot % 24 AS INTEGER) AS hour_of_day
    FROM (SELECT district, count(*) AS total, unnest(range(168)) AS slot FROM timed GROUP BY district)
)
SELECT s.district, day_of_week, hour_of_day, count(occurred_at) AS incidents, count(occurred_at) / total AS share
FROM slots s LEFT JOIN timed t
  ON s.district IS NOT DISTINCT FROM t.district AND isodow(occurred_at) = day_of_week
 AND hour(occurred_at) = hour_of_day
GROUP BY s.district, day_of_week, hour_of_day, total
