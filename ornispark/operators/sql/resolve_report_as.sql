WITH s AS (SELECT DISTINCT release_year, species_code, report_as FROM taxonomy_releases WHERE report_as IS NOT NULL),
t AS (SELECT DISTINCT release_year, species_code, scientific_name FROM taxonomy_releases)
SELECT s.release_year, s.species_code, s.report_as, t.scientific_name AS target_scientific_name
FROM s LEFT JOIN t ON s.release_year = t.release_year AND s.report_as = t.species_code
