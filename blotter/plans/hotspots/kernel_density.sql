WITH near AS (
    SELECT incidents, CAST(floor(x * 1000) + dx AS INTEGER) AS cell_x, CAST(floor(y * 1000) + dy AS INTEGER) AS cell_y,
           sqrt(((cell_x + 0.5) / 1000 - x) ^ 2 + ((cell_y + 0.5) / 1000 - y) ^ 2) AS d
    FROM (SELECT *, unnest(range(-4, 5)) AS dy FROM (SELECT *, unnest(range(-4, 5)) AS dx FROM {{incident_sites}}))
)
SELECT cell_x, cell_y, sum(incidents * (1 - (d / 0.003) ^ 2) ^ 2) AS density
FROM near WHERE d < 0.003
GROUP BY cell_x, cell_y
HAVING density >= 0.01
