WITH reports AS (
    SELECT primary_type, CAST(occurred_at AS DATE) AS occurred_on,
           date_diff('day', occurred_at, received_at) AS lag,
           date_diff('day', occurred_at, (SELECT max(received_at) FROM incident_feed)) AS age
    FROM {{first_deliveries}}
    WHERE lag BETWEEN 0 AND 28 AND occurred_on >= (SELECT CAST(min(received_at) AS DATE) FROM incident_feed)
),
recent AS (SELECT primary_type, occurred_on, age, count(*) AS reported FROM reports WHERE age < 28 GROUP BY ALL)
SELECT r.primary_type, r.occurred_on, reported, avg(CAST(s.lag <= r.age AS INTEGER)) AS completeness,
       reported / nullif(completeness, 0) AS expected
FROM recent r LEFT JOIN reports s ON r.primary_type IS NOT DISTINCT FROM s.primary_type AND s.age >= 28
GROUP BY r.primary_type, r.occurred_on, reported
