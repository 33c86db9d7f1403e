SELECT DISTINCT species_code, scientific_name, category, release_year FROM taxonomy_releases
WHERE release_year = 2024 AND species_code IN (SELECT species_code FROM trait_sheet)
