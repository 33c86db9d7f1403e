SELECT DISTINCT unit AS unit_name, subunit AS subunit_name FROM survey_rows WHERE unit IS NOT NULL AND subunit IS NOT NULL
