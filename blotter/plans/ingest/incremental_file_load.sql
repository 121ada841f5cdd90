WITH points AS {{split_lines}},
shapes AS (SELECT zone_id AS shape_id, rings FROM zones),
cover AS (SELECT x, y, count(*) AS zones FROM {{covering_shapes}} GROUP BY x, y)
SELECT file_name,
       count(line_id) AS records,
       count(line_id) FILTER (f IS NULL) AS malformed,
       count(f) FILTER (x IS NULL OR y IS NULL) AS no_point,
       count(x + y) FILTER (zones IS NULL) AS no_zone,
       count(zones) AS loaded,
       CAST(coalesce(sum(zones), 0) AS BIGINT) AS rows_written
FROM (SELECT DISTINCT file_name FROM incident_lines)
LEFT JOIN points USING (file_name)
LEFT JOIN cover USING (x, y)
GROUP BY file_name
