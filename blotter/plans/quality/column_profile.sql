WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM incident_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, received_at, id))))
    GROUP BY column_name, value
)
SELECT column_name,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS nulls,
       CAST(coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0) AS BIGINT) AS blanks,
       count(value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
