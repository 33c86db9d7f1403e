WITH matched AS (
    SELECT DISTINCT t.*, x.scientific_name AS taxon_scientific_name
    FROM (SELECT DISTINCT * FROM trait_sheet) t
    JOIN (SELECT DISTINCT species_code, category, heb_name, scientific_name FROM taxonomy_releases WHERE release_year = 2024) x
      ON t.species_code = x.species_code AND t.category = x.category
     AND (t.heb_name = x.heb_name OR t.sci_name = x.scientific_name)
)
SELECT DISTINCT species_code, tok AS presence_il FROM (
  SELECT species_code, trim(unnest(string_split(lower(presence_il), ','))) AS tok FROM matched)
WHERE tok IN ('vagrant', 'winter visitor', 'summer visitor', 'resident', 'passage migrant')
