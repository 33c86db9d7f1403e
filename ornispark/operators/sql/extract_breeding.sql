SELECT b.unit AS unit_name, s.species_code, coalesce(bool_or(b.is_breeding = 1), false) AS is_breeding
FROM breeding_sheet b JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON b.sci_name = s.scientific_name GROUP BY b.unit, s.species_code
