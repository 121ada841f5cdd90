SELECT primary_type,
       CASE WHEN occurred_at IS NULL THEN 'unreadable'
            WHEN occurred_at = date_trunc('year', occurred_at) THEN 'year'
            WHEN occurred_at = date_trunc('month', occurred_at) THEN 'month'
            WHEN occurred_at = date_trunc('day', occurred_at) THEN 'day'
            WHEN occurred_at = date_trunc('hour', occurred_at) THEN 'hour'
            ELSE 'finer' END AS unit,
       count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY primary_type) AS share
FROM {{timed_incidents}}
GROUP BY 1, 2
