WITH e AS (SELECT DISTINCT from_code, to_code FROM release_crosswalk WHERE from_year = 2023 AND to_year = 2024),
o AS (SELECT from_code, count(*) AS n FROM e GROUP BY 1), i AS (SELECT to_code, count(*) AS n FROM e GROUP BY 1),
a AS (SELECT DISTINCT species_code, scientific_name FROM taxonomy_releases WHERE release_year = 2023),
b AS (SELECT DISTINCT species_code, scientific_name FROM taxonomy_releases WHERE release_year = 2024),
lab AS (
  SELECT e.from_code, e.to_code,
         CASE WHEN o.n >= 2 THEN 'split' WHEN i.n >= 2 THEN 'lump'
              WHEN a.scientific_name IS DISTINCT FROM b.scientific_name THEN 'rename' END AS change_type
  FROM e JOIN o USING (from_code) JOIN i USING (to_code)
  LEFT JOIN a ON a.species_code = e.from_code LEFT JOIN b ON b.species_code = e.to_code)
SELECT * FROM lab WHERE change_type IS NOT NULL
UNION ALL SELECT NULL, species_code, 'new' FROM b WHERE species_code NOT IN (SELECT to_code FROM e)
UNION ALL SELECT species_code, NULL, 'deprecated' FROM a WHERE species_code NOT IN (SELECT from_code FROM e)
