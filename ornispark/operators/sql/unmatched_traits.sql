SELECT species_code, sci_name FROM trait_sheet
WHERE species_code NOT IN (SELECT species_code FROM taxonomy_releases WHERE release_year = 2024)
