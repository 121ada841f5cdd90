SELECT line_id, file_name,
       CASE WHEN f IS NULL THEN 'malformed'
            WHEN f[20] IS NULL OR f[21] IS NULL THEN 'missing_point'
            ELSE 'bad_point' END AS reason,
       line_text
FROM {{split_lines}}
WHERE x IS NULL OR y IS NULL
