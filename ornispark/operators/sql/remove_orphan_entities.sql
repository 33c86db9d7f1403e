SELECT DISTINCT species_code FROM taxonomy_releases
WHERE species_code NOT IN (SELECT species_code FROM taxonomy_releases WHERE release_year = 2024)
