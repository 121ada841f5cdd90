WITH feed AS {{typed_feed}}
SELECT row_id, 'bad_point' AS rule, id FROM feed
WHERE px IS NULL OR py IS NULL OR abs(px) > 180 OR abs(py) > 90 OR (px = 0 AND py = 0)
UNION ALL SELECT row_id, 'bad_time', id FROM feed WHERE occurred_at IS NULL
UNION ALL SELECT row_id, 'updated_before_time', id FROM feed WHERE updated_at < occurred_at
UNION ALL SELECT row_id, 'year_mismatch', id FROM feed
WHERE occurred_at IS NOT NULL AND year_text IS DISTINCT FROM strftime(occurred_at, '%Y')
UNION ALL SELECT row_id, 'bad_label', id FROM feed WHERE coalesce(arrest, '') NOT IN ('true', 'false')
UNION ALL SELECT row_id, 'unknown_code', id FROM feed ANTI JOIN offense_codes USING (iucr)
