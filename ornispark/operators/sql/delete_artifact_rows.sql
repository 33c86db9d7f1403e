SELECT record_id, point_name FROM survey_rows
WHERE NOT coalesce(starts_with(point_name, 'TEST'), false)
