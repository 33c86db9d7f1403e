WITH cur AS (SELECT * FROM taxonomy_releases WHERE release_year = 2024)
SELECT 'survey_rows' AS table_name, 'sci_name' AS column_name, sci_name AS value, count(*) AS row_count FROM survey_rows
  WHERE sci_name IS NOT NULL AND sci_name NOT IN (SELECT scientific_name FROM cur) GROUP BY sci_name
UNION ALL SELECT 'breeding_sheet', 'sci_name', sci_name, count(*) FROM breeding_sheet
  WHERE sci_name IS NOT NULL AND sci_name NOT IN (SELECT scientific_name FROM cur) GROUP BY sci_name
UNION ALL SELECT 'interaction_sheet', 'sci_name', sci_name, count(*) FROM interaction_sheet
  WHERE sci_name IS NOT NULL AND sci_name NOT IN (SELECT scientific_name FROM cur) GROUP BY sci_name
UNION ALL SELECT 'trait_sheet', 'species_code', species_code, count(*) FROM trait_sheet
  WHERE species_code IS NOT NULL AND species_code NOT IN (SELECT species_code FROM cur) GROUP BY species_code
UNION ALL SELECT 'taxonomy_releases', 'report_as', t.report_as, count(*) FROM taxonomy_releases t
  WHERE t.report_as IS NOT NULL AND NOT EXISTS (SELECT 1 FROM taxonomy_releases p WHERE p.species_code = t.report_as AND p.release_year = t.release_year) GROUP BY t.report_as
UNION ALL SELECT 'release_crosswalk', 'from_code', x.from_code, count(*) FROM release_crosswalk x
  WHERE NOT EXISTS (SELECT 1 FROM taxonomy_releases p WHERE p.species_code = x.from_code AND p.release_year = x.from_year) GROUP BY x.from_code
UNION ALL SELECT 'release_crosswalk', 'to_code', x.to_code, count(*) FROM release_crosswalk x
  WHERE NOT EXISTS (SELECT 1 FROM taxonomy_releases p WHERE p.species_code = x.to_code AND p.release_year = x.to_year) GROUP BY x.to_code
