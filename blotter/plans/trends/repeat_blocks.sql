WITH firsts AS (
    SELECT block, primary_type, id, min(occurred_at) AS first_at FROM {{timed_incidents}}
    WHERE occurred_at IS NOT NULL AND id IS NOT NULL AND block IS NOT NULL AND primary_type IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, epoch(first_at - lag(first_at) OVER (PARTITION BY block, primary_type ORDER BY first_at)) / 3600 AS gap
    FROM firsts
)
SELECT block, primary_type, count(*) AS incidents, count(*) FILTER (gap <= 720) AS quick_repeats,
       median(gap) AS median_gap_hours, max(first_at) AS last_at
FROM gaps
GROUP BY block, primary_type
HAVING count(*) >= 2
