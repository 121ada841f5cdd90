-- The stored incidents with their two time texts read strictly.
SELECT *, CAST(year(occurred_at) AS INTEGER) AS occurred_year, CAST(occurred_at AS DATE) AS occurred_on
FROM (
    SELECT * EXCLUDE (pattern),
           CASE WHEN regexp_full_match(date_text, pattern)
                THEN try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
           CASE WHEN regexp_full_match(updated_on, pattern)
                THEN try_strptime(upper(updated_on), '%m/%d/%Y %I:%M:%S %p') END AS updated_at
    FROM (SELECT *, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]' AS pattern FROM incidents)
)
