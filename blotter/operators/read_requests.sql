-- The requests with their dates read strictly, as midnights.
SELECT *, start_at IS NOT NULL AND end_at IS NOT NULL
          AND coalesce(isfinite(x_min) AND isfinite(y_min) AND isfinite(x_max) AND isfinite(y_max), false) AS is_valid
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '\d\d/\d\d/\d{4}')
                THEN try_strptime(start_date, '%m/%d/%Y') END AS start_at,
           CASE WHEN regexp_full_match(end_date, '\d\d/\d\d/\d{4}')
                THEN try_strptime(end_date, '%m/%d/%Y') END AS end_at
    FROM report_requests
)
