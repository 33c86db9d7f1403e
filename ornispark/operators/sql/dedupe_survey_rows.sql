SELECT DISTINCT * FROM survey_rows
