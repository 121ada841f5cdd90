SELECT token, CAST(sum(len([t FOR t IN tokens IF t = token])) AS BIGINT) AS occurrences,
       count(*) AS incidents, count(*) FILTER (arrest = 'true') AS arrests
FROM (
    SELECT arrest, tokens, unnest(list_distinct(tokens)) AS token FROM {{incident_tokens}}
    WHERE arrest IN ('true', 'false')
)
GROUP BY token
