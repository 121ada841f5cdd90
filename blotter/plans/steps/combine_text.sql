SELECT id, concat_ws(' ', primary_type, description) AS text FROM incidents
