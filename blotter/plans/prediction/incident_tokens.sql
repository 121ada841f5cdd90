-- The stored incidents with the tokens of their type and description.
SELECT *, CASE WHEN text = '' THEN ['']
               WHEN regexp_full_match(text, '[[:space:]]+') THEN []
               ELSE regexp_split_to_array(regexp_replace(lower(text), '[[:space:]]+$', ''), '[[:space:]]') END AS tokens
FROM (SELECT *, concat_ws(' ', primary_type, description) AS text FROM incidents)
