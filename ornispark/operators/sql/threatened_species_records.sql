WITH matched AS (
    SELECT DISTINCT t.*, x.scientific_name AS taxon_scientific_name
    FROM (SELECT DISTINCT * FROM trait_sheet) t
    JOIN (SELECT DISTINCT species_code, category, heb_name, scientific_name FROM taxonomy_releases WHERE release_year = 2024) x
      ON t.species_code = x.species_code AND t.category = x.category
     AND (t.heb_name = x.heb_name OR t.sci_name = x.scientific_name)
),
th AS (SELECT species_code, conservation_code_il2018 AS conservation_code FROM matched
       WHERE conservation_code_il2018 IN ('VU', 'EN', 'CR', 'RE_AS_BREED', 'RE'))
SELECT r.unit, s.species_code, min(th.conservation_code) AS conservation_code, count(*) AS records,
       CAST(sum((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0) + coalesce(rad_over_250, 0))) AS BIGINT) AS individuals, max(r.year) AS last_year
FROM (SELECT DISTINCT * FROM survey_rows) r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name JOIN th ON th.species_code = s.species_code
GROUP BY r.unit, s.species_code
