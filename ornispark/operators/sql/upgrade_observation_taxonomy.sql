WITH old AS (SELECT scientific_name, min(species_code) AS old_code FROM taxonomy_releases WHERE release_year = 2023 GROUP BY 1),
new AS (SELECT species_code, min(scientific_name) AS name FROM taxonomy_releases WHERE release_year = 2024 GROUP BY 1),
next AS (
  SELECT from_code, count(DISTINCT to_code) AS n, min(to_code) AS code, min(name) AS name
  FROM release_crosswalk JOIN new ON to_code = species_code WHERE from_year = 2023 AND to_year = 2024 GROUP BY 1
)
SELECT DISTINCT record_id, old_code, CASE WHEN n = 1 THEN 'linked' WHEN n > 1 THEN 'split' ELSE 'dropped' END AS outcome,
  CASE WHEN n = 1 THEN code END AS new_code, CASE WHEN n = 1 THEN name END AS new_name
FROM survey_rows JOIN old ON sci_name = scientific_name LEFT JOIN next ON from_code = old_code
