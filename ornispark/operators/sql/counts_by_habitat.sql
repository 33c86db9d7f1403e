SELECT r.habitat AS habitat_type, s.species_code, t.scientific_name, CAST(sum((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0))) AS BIGINT) AS total_count
FROM survey_rows r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name
JOIN (SELECT DISTINCT species_code, scientific_name FROM taxonomy_releases WHERE release_year = 2024) t ON t.species_code = s.species_code
WHERE r.habitat IS NOT NULL
GROUP BY r.habitat, s.species_code, t.scientific_name
ORDER BY habitat_type, total_count DESC, species_code
