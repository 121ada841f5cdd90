SELECT *, (last_28 - prior_28) / nullif(prior_28, 0) AS change_28,
       (year_to_date - prior_year_to_date) / nullif(prior_year_to_date, 0) AS change_year
FROM (
    SELECT district, primary_type,
           count(*) FILTER (occurred_on BETWEEN '2019-02-16' AND '2019-03-15') AS last_28,
           count(*) FILTER (occurred_on BETWEEN '2019-01-19' AND '2019-02-15') AS prior_28,
           count(*) FILTER (occurred_on BETWEEN '2019-01-01' AND '2019-03-15') AS year_to_date,
           count(*) FILTER (occurred_on BETWEEN '2018-01-01' AND '2018-03-15') AS prior_year_to_date
    FROM {{timed_incidents}}
    GROUP BY district, primary_type
)
WHERE last_28 + prior_28 + year_to_date + prior_year_to_date > 0
