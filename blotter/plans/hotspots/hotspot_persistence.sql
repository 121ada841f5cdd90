WITH cells AS (
    SELECT primary_type, occurred_year, floor(x * 200) AS cell_x, floor(y * 200) AS cell_y, count(*) AS n
    FROM {{timed_incidents}}
    WHERE abs(x) <= 180 AND abs(y) <= 90 AND primary_type IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY ALL
),
hot AS (
    SELECT primary_type, occurred_year + 1 AS next_year, cell_x, cell_y FROM cells
    QUALIFY row_number() OVER (PARTITION BY primary_type, occurred_year ORDER BY n DESC, cell_x, cell_y)
         <= ceil(count(*) OVER (PARTITION BY primary_type, occurred_year) / 20)
),
lists AS (SELECT primary_type, next_year AS occurred_year, list([cell_x, cell_y]) AS hot_list FROM hot GROUP BY ALL),
sums AS (
    SELECT primary_type, occurred_year, len(hot_list) AS hot_cells, CAST(sum(n) AS BIGINT) AS incidents,
           CAST(sum(if(list_contains(hot_list, [cell_x, cell_y]), n, 0)) AS BIGINT) AS hits
    FROM cells JOIN lists USING (primary_type, occurred_year)
    GROUP BY ALL
)
SELECT *, hits / incidents AS hit_rate FROM sums
