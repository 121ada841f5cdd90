SELECT block, n AS incidents, row_number() OVER ranking AS block_rank,
       sum(n) OVER ranking / sum(n) OVER () AS cumulative_share,
       2 * (sum(n) OVER ranking - n) < sum(n) OVER () AS in_top_half
FROM (SELECT block, count(*) AS n FROM incidents WHERE block IS NOT NULL GROUP BY block)
WINDOW ranking AS (ORDER BY n DESC, block)
