-- The distinct valid points of the incidents.
SELECT x, y, count(*) AS incidents, count(*) FILTER (arrest = 'true') AS arrests
FROM incidents WHERE abs(x) <= 180 AND abs(y) <= 90 GROUP BY x, y
