SELECT id, CAST(unnest(range(len(tokens))) AS INTEGER) AS place, unnest(tokens) AS token FROM {{incident_tokens}}
