SELECT record_id, CAST((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0)) AS INTEGER) AS count_under_250 FROM survey_rows
