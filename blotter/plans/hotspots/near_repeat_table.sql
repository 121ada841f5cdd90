SELECT primary_type,
       CASE WHEN same_point THEN 0 WHEN metres <= 100 THEN 100 WHEN metres <= 200
            THEN 200 ELSE 400 END AS distance_band,
       CASE WHEN days <= 1 THEN 1 WHEN days <= 3 THEN 3 WHEN days <= 7 THEN 7 ELSE 14 END AS day_band,
       count(*) AS pairs
FROM {{close_incident_pairs}}
GROUP BY 1, 2, 3
