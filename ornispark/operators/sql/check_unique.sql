SELECT 'taxonomy_releases' AS table_name, concat_ws('|', species_code, CAST(release_year AS VARCHAR)) AS key_value, count(*) AS row_count
FROM taxonomy_releases WHERE species_code IS NOT NULL AND release_year IS NOT NULL GROUP BY species_code, release_year HAVING count(*) > 1
UNION ALL SELECT 'trait_sheet', species_code, count(*) FROM trait_sheet WHERE species_code IS NOT NULL GROUP BY species_code HAVING count(*) > 1
UNION ALL SELECT 'breeding_sheet', concat_ws('|', unit, subunit, sci_name), count(*) FROM breeding_sheet
  WHERE unit IS NOT NULL AND subunit IS NOT NULL AND sci_name IS NOT NULL GROUP BY unit, subunit, sci_name HAVING count(*) > 1
UNION ALL SELECT 'correction_rules', CAST(rule_id AS VARCHAR), count(*) FROM correction_rules WHERE rule_id IS NOT NULL GROUP BY rule_id HAVING count(*) > 1
UNION ALL SELECT 'label_map', input, count(*) FROM label_map WHERE input IS NOT NULL GROUP BY input HAVING count(*) > 1
UNION ALL SELECT 'spelling_fixes', old_name, count(*) FROM spelling_fixes WHERE old_name IS NOT NULL GROUP BY old_name HAVING count(*) > 1
