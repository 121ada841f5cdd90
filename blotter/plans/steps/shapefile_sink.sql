SELECT premises_id AS id, nullif(rtrim(kind, ' '), '') AS kind, CAST(coalesce(len(rings), 0) AS INTEGER) AS ring_count,
       CAST(coalesce(len(flatten(rings)), 0) AS INTEGER) AS vertex_count
FROM premises
