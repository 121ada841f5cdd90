WITH stored AS (SELECT id, max(coalesce(updated_at, '-infinity')) AS stored_at FROM {{timed_incidents}} GROUP BY id),
points AS (
    SELECT * REPLACE (px AS x, py AS y)
    FROM {{newest_deliveries}} LEFT JOIN stored USING (id)
    WHERE stored_at IS NULL OR updated_at > stored_at
),
shapes AS (SELECT zone_id AS shape_id, zcta5ce10, rings FROM zones)
SELECT id, case_number, date_text, primary_type, arrest, updated_on, x, y, zip_code
FROM incidents ANTI JOIN points USING (id)
UNION ALL
SELECT id, case_number, date_text, primary_type, arrest, updated_on, x, y, zcta5ce10
FROM points JOIN {{covering_shapes}} USING (x, y) JOIN shapes USING (shape_id)
