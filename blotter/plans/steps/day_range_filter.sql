SELECT id, occurred_at FROM {{timed_incidents}} WHERE occurred_on BETWEEN DATE '2008-01-01' AND DATE '2018-01-01'
