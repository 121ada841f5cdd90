SELECT id, occurred_at, strftime(occurred_at, '%m/%d/%Y %I:%M:%S %p') AS crime_timestamp FROM {{timed_incidents}}
