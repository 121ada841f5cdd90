SELECT id, date_text, occurred_at FROM {{timed_incidents}}
