WITH records AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS month_start,
           primary_type, description, location_description, district, arrest
    FROM incident_feed
    UNION ALL
    SELECT NULL, primary_type, description, location_description, district, arrest FROM incidents
), shares AS (
    SELECT month_start, field, value, sum(count(*)) OVER (PARTITION BY month_start, field) AS total,
           count(*) / total AS share
    FROM records
    UNPIVOT INCLUDE NULLS (value FOR field IN (primary_type, description, location_description, district, arrest))
    GROUP BY month_start, field, value
), gains AS (
    SELECT fresh.*, fresh.share - coalesce(stored.share, 0) AS gain, stored.share IS NULL AS unseen
    FROM shares fresh LEFT JOIN shares stored
      ON stored.month_start IS NULL AND fresh.field = stored.field AND fresh.value IS NOT DISTINCT FROM stored.value
    WHERE fresh.month_start IS NOT NULL
)
SELECT month_start, field, CAST(total AS BIGINT) AS deliveries, sum(greatest(gain, 0)) AS distance,
       sum(if(unseen, share, 0)) AS unseen_share,
       first(value ORDER BY gain DESC, value) FILTER (value IS NOT NULL) AS grown_value
FROM gains GROUP BY 1, 2, 3
