WITH RECURSIVE pairs AS (SELECT id_a, id_b FROM {{close_incident_pairs}} WHERE metres <= 200 AND days <= 7),
links AS (SELECT id_a AS a, id_b AS b FROM pairs UNION SELECT id_b, id_a FROM pairs),
reach(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON other = a)
SELECT id, min(other) AS chain_id, count(*) AS chain_size FROM reach GROUP BY id
