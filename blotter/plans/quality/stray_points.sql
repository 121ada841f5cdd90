WITH shapes AS (SELECT area_code AS shape_id, rings FROM areas WHERE layer = 'district'),
boxes AS (
    SELECT shape_id AS district, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM {{shape_edges}} GROUP BY shape_id
),
gaps AS (
    SELECT x, y, district, greatest(west - x, x - east, south - y, y - north) AS gap
    FROM incidents JOIN boxes USING (district)
    WHERE isfinite(x) AND isfinite(y)
)
SELECT x, y, count(*) AS incidents, count(DISTINCT district) AS districts, min(gap) AS degrees_off
FROM gaps
WHERE gap > 0.25
GROUP BY x, y
