SELECT i.iucr,
       CASE WHEN c.iucr IS NULL THEN 'unknown_code'
            WHEN i.primary_type IS DISTINCT FROM c.primary_type THEN 'type_differs'
            WHEN i.description IS DISTINCT FROM c.description THEN 'description_differs'
            ELSE 'agrees' END AS status,
       count(*) AS incidents, count(DISTINCT [i.primary_type, i.description]) AS wordings
FROM incidents i LEFT JOIN offense_codes c ON i.iucr = c.iucr
GROUP BY 1, 2
UNION ALL
SELECT iucr, 'unused', 0, 0 FROM offense_codes ANTI JOIN incidents USING (iucr)
