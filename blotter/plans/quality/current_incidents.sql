SELECT * EXCLUDE (occurred_at, updated_at, occurred_year, occurred_on), count(*) OVER (PARTITION BY id) AS stored_rows
FROM {{timed_incidents}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, x DESC, y DESC, case_number DESC, date_text DESC, block DESC, iucr DESC,
             primary_type DESC, description DESC, location_description DESC, arrest DESC, domestic DESC, beat DESC,
             district DESC, ward DESC, community_area DESC, fbi_code DESC, x_coordinate DESC, y_coordinate DESC,
             year_text DESC, updated_on DESC, zip_code DESC
) = 1
UNION ALL
SELECT *, count(*) FROM incidents WHERE id IS NULL GROUP BY ALL
