SELECT DISTINCT unit AS unit_name, subunit AS subunit_name, site AS site_name FROM survey_rows WHERE unit IS NOT NULL AND site IS NOT NULL
