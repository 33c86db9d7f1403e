SELECT DISTINCT unit AS unit_name FROM survey_rows WHERE unit IS NOT NULL
