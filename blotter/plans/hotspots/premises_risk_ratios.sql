WITH built_up AS (
    SELECT floor(x * 1000) + dx AS cell_x, floor(y * 1000) + dy AS cell_y,
           list_sort(list_intersect(list(kind), ['bar', 'school', 'station'])) AS nearby
    FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM (SELECT kind, x, y, unnest([-1, 0, 1]) AS dx FROM premises))
    WHERE abs(x) <= 180 AND abs(y) <= 90
    GROUP BY 1, 2
), counts AS (
    SELECT floor(x * 1000) AS cell_x, floor(y * 1000) AS cell_y, sum(incidents) AS n
    FROM {{incident_sites}} GROUP BY 1, 2
), per_kind AS (
    SELECT nearby, coalesce(n, 0) AS n, unnest(['bar', 'school', 'station']) AS kind
    FROM built_up LEFT JOIN counts USING (cell_x, cell_y)
), comparisons AS (
    SELECT kind, count(*) AS all_cells, sum(n) AS all_n,
           count(*) FILTER (kind IN nearby) AS near_cells, sum(if(kind IN nearby, n, 0)) AS near_n
    FROM per_kind GROUP BY kind, list_filter(nearby, lambda other: other != kind)
)
SELECT kind, CAST(sum(near_cells) AS BIGINT) AS cells, CAST(sum(near_n) AS BIGINT) AS incidents,
       sum(near_n * (all_cells - near_cells) / all_cells)
           / nullif(sum((all_n - near_n) * near_cells / all_cells), 0) AS risk_ratio
FROM comparisons GROUP BY kind
