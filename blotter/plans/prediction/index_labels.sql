WITH numbers AS (
    SELECT field, label, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, label) - 1 AS number
    FROM incidents UNPIVOT (label FOR field IN (arrest, primary_type, location_description))
    GROUP BY field, label
)
SELECT row_id,
       CAST(coalesce(a.number, (SELECT count(DISTINCT arrest) FROM incidents)) AS INTEGER) AS arrest_index,
       CAST(coalesce(t.number, (SELECT count(DISTINCT primary_type) FROM incidents)) AS INTEGER) AS type_index,
       CAST(coalesce(p.number, (SELECT count(DISTINCT location_description) FROM incidents)) AS INTEGER) AS place_index
FROM incident_feed
LEFT JOIN numbers a ON a.field = 'arrest' AND a.label = arrest
LEFT JOIN numbers t ON t.field = 'primary_type' AND t.label = primary_type
LEFT JOIN numbers p ON p.field = 'location_description' AND p.label = location_description
