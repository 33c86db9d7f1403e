SELECT DISTINCT record_id, column_name FROM (
  SELECT record_id, 'rad_0_20' AS column_name FROM survey_rows WHERE rad_0_20 < 0
  UNION ALL SELECT record_id, 'rad_20_100' FROM survey_rows WHERE rad_20_100 < 0
  UNION ALL SELECT record_id, 'rad_100_250' FROM survey_rows WHERE rad_100_250 < 0
  UNION ALL SELECT record_id, 'rad_over_250' FROM survey_rows WHERE rad_over_250 < 0)
