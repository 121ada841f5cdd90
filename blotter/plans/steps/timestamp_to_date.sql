SELECT id, occurred_at, occurred_on FROM {{timed_incidents}}
