SELECT r.unit, r.year, s.species_code, count(*) AS records, CAST(sum((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0) + coalesce(rad_over_250, 0))) AS BIGINT) AS individuals
FROM (SELECT DISTINCT * FROM survey_rows) r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name GROUP BY ALL
