SELECT s.species_code, min(b.sci_name) AS scientific_name, coalesce(bool_or(b.is_breeding = 1), false) AS is_breeding
FROM breeding_sheet b JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON b.sci_name = s.scientific_name
WHERE b.unit = (SELECT min(unit) FROM breeding_sheet) GROUP BY s.species_code
