-- The deliveries with their times read strictly and their point as finite numbers px and py.
SELECT * EXCLUDE (time_pattern, number_pattern),
       CASE WHEN regexp_full_match(date_text, time_pattern)
            THEN try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
       CASE WHEN regexp_full_match(updated_on, time_pattern)
            THEN try_strptime(upper(updated_on), '%m/%d/%Y %I:%M:%S %p') END AS updated_at,
       CASE WHEN regexp_full_match(x, number_pattern) AND isfinite(TRY_CAST(x AS DOUBLE))
            THEN TRY_CAST(x AS DOUBLE) END AS px,
       CASE WHEN regexp_full_match(y, number_pattern) AND isfinite(TRY_CAST(y AS DOUBLE))
            THEN TRY_CAST(y AS DOUBLE) END AS py
FROM (
    SELECT *,
           '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]' AS time_pattern,
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_pattern
    FROM incident_feed
)
