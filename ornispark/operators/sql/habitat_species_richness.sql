SELECT r.habitat, r.year, count(DISTINCT s.species_code) AS species_count
FROM survey_rows r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name WHERE r.habitat IS NOT NULL GROUP BY ALL
