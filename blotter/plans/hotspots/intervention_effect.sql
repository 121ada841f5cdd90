WITH counts AS (
    SELECT primary_type,
           CASE WHEN x BETWEEN -87.64 AND -87.61 AND y BETWEEN 41.87 AND 41.90 THEN 'box'
                WHEN x BETWEEN -87.64 - 1e-2 AND -87.61 + 1e-2 AND y BETWEEN 41.87 - 1e-2 AND 41.90 + 1e-2 THEN 'buffer'
                ELSE 'outside' END AS place,
           count(*) FILTER (occurred_year = 2017) AS before, count(*) FILTER (occurred_year = 2018) AS after
    FROM {{timed_incidents}}
    WHERE abs(x) <= 180 AND abs(y) <= 90 AND occurred_on BETWEEN DATE '2017-01-02' AND DATE '2018-12-30'
    GROUP BY ALL
), compared AS (
    SELECT own.*, control.before AS control, control.after / nullif(control.before, 0) AS growth
    FROM counts own LEFT JOIN counts control
      ON control.place = 'outside' AND own.primary_type IS NOT DISTINCT FROM control.primary_type
    WHERE own.place != 'outside'
)
SELECT primary_type, place, before, after, before * growth AS expected, after - expected AS effect,
       effect / nullif(sqrt(after + before * growth ^ 2 + before ^ 2 * (growth + growth ^ 2) / control), 0) AS z_score
FROM compared
