WITH usual AS (
    SELECT block, x, y, count(*) / sum(count(*)) OVER (PARTITION BY block) AS support
    FROM incidents
    WHERE abs(x) <= 180 AND abs(y) <= 90
    GROUP BY block, x, y
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, x, y) = 1
)
SELECT row_id, id, block, usual.x, usual.y, support
FROM {{typed_feed}} LEFT JOIN usual USING (block)
WHERE px IS NULL OR py IS NULL OR abs(px) > 180 OR abs(py) > 90 OR (px = 0 AND py = 0)
