WITH waits AS (
    SELECT primary_type, arrested_at IS NOT NULL AS arrested,
           date_sub('day', received_at, coalesce(arrested_at, (SELECT max(received_at) FROM incident_feed))) AS days
    FROM {{first_deliveries}}
    LEFT JOIN (SELECT id, min(received_at) AS arrested_at FROM incident_feed WHERE arrest = 'true' GROUP BY id)
        USING (id)
    WHERE arrest = 'false'
), steps AS (
    SELECT step.primary_type, step.days, count(*) AS waiting,
           count(*) FILTER (wait.arrested AND wait.days = step.days) AS arrests
    FROM (SELECT DISTINCT primary_type, days FROM waits WHERE arrested) step
    JOIN waits wait ON wait.primary_type IS NOT DISTINCT FROM step.primary_type AND wait.days >= step.days
    GROUP BY ALL
)
SELECT primary_type, CAST(days AS INTEGER) AS days, waiting, arrests,
       1 - product(1 - arrests / waiting) OVER (PARTITION BY primary_type ORDER BY days) AS share_arrested
FROM steps
