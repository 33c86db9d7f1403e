SELECT DISTINCT record_id, column_name FROM (
  SELECT record_id, 'monitors_name' AS column_name FROM survey_rows WHERE trim(monitors_name) = ''
  UNION ALL SELECT record_id, 'notes' FROM survey_rows WHERE trim(notes) = ''
  UNION ALL SELECT record_id, 'comment_weather' FROM survey_rows WHERE trim(comment_weather) = ''
  UNION ALL SELECT record_id, 'comment_disturbances' FROM survey_rows WHERE trim(comment_disturbances) = ''
  UNION ALL SELECT record_id, 'disturbances' FROM survey_rows WHERE trim(disturbances) = '')
