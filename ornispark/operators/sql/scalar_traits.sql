WITH matched AS (
    SELECT DISTINCT t.*, x.scientific_name AS taxon_scientific_name
    FROM (SELECT DISTINCT * FROM trait_sheet) t
    JOIN (SELECT DISTINCT species_code, category, heb_name, scientific_name FROM taxonomy_releases WHERE release_year = 2024) x
      ON t.species_code = x.species_code AND t.category = x.category
     AND (t.heb_name = x.heb_name OR t.sci_name = x.scientific_name)
)
SELECT species_code,
       CASE WHEN alien_invasive = 1 THEN 'alien' WHEN alien_invasive = 0 AND native_invasive = 1 THEN 'native' END AS invasiveness,
       CASE synanthrope WHEN 1 THEN true WHEN 0 THEN false END AS synanthrope,
       CASE breeding_il WHEN 1 THEN true WHEN 0 THEN false END AS breeding_il,
       mass_g, reference
FROM matched
