SELECT DISTINCT s.release_year, s.species_code, s.report_as, 'report_as code not found in release' AS reason
FROM taxonomy_releases s
WHERE s.report_as IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxonomy_releases t WHERE t.release_year = s.release_year AND t.species_code = s.report_as)
