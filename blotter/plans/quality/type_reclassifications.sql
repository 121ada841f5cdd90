SELECT opening.primary_type AS first_type, newest.primary_type AS current_type, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY opening.primary_type) AS share
FROM {{first_deliveries}} opening JOIN {{newest_deliveries}} newest USING (id)
GROUP BY 1, 2
