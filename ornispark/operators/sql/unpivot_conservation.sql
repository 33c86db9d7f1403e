WITH matched AS (
    SELECT DISTINCT t.*, x.scientific_name AS taxon_scientific_name
    FROM (SELECT DISTINCT * FROM trait_sheet) t
    JOIN (SELECT DISTINCT species_code, category, heb_name, scientific_name FROM taxonomy_releases WHERE release_year = 2024) x
      ON t.species_code = x.species_code AND t.category = x.category
     AND (t.heb_name = x.heb_name OR t.sci_name = x.scientific_name)
)
SELECT * FROM (
  SELECT species_code, 'Global' AS conservation_scheme, conservation_code_world AS conservation_code FROM matched
  UNION ALL SELECT species_code, 'IL_2002', conservation_code_il2002 FROM matched
  UNION ALL SELECT species_code, 'IL_2018', conservation_code_il2018 FROM matched)
WHERE conservation_code IN ('LC', 'NE', 'NT', 'EN', 'VU', 'CR', 'DD', 'RE_AS_BREED', 'RE', 'EW', 'EX')
