SELECT record_id, sci_name, 'scientific name not in taxonomy' AS reason FROM survey_rows
WHERE sci_name IS NOT NULL
  AND sci_name NOT IN (SELECT scientific_name FROM taxonomy_releases WHERE release_year = 2024)
