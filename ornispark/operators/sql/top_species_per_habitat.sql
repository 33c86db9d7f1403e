WITH t AS (SELECT r.habitat, s.species_code, CAST(sum((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0))) AS BIGINT) AS total
           FROM (SELECT DISTINCT * FROM survey_rows) r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name WHERE r.habitat IS NOT NULL GROUP BY ALL)
SELECT habitat, species_code, total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY habitat ORDER BY total DESC) AS rank FROM t) WHERE rank <= 5
