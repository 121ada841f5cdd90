SELECT occurred_year, count(*) AS incidents, count(DISTINCT id) AS distinct_ids, count(DISTINCT zip_code) AS zones,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM {{timed_incidents}}
GROUP BY occurred_year
