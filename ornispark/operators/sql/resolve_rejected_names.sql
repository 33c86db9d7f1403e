WITH plain AS (
  SELECT DISTINCT release_year, species_code, scientific_name, trim(regexp_replace(lower(scientific_name), '\s+', ' ', 'g')) AS plain FROM taxonomy_releases
),
listed AS (SELECT * FROM plain WHERE release_year = 2024),
names AS (
  SELECT sci_name, count(DISTINCT record_id) AS records, trim(regexp_replace(lower(sci_name), '\s+', ' ', 'g')) AS plain
  FROM survey_rows WHERE sci_name IS NOT NULL AND sci_name NOT IN (SELECT scientific_name FROM listed) GROUP BY 1
),
spelled AS (SELECT plain, min(species_code) AS code FROM listed GROUP BY 1),
next AS (
  SELECT from_code, min(to_code) AS code FROM release_crosswalk
  WHERE from_year = 2023 AND to_year = 2024 AND to_code IN (SELECT species_code FROM listed)
  GROUP BY 1 HAVING count(DISTINCT to_code) = 1
),
older AS (SELECT plain, next.code FROM (SELECT plain, min(species_code) AS old_code FROM plain WHERE release_year = 2023 GROUP BY 1) JOIN next ON from_code = old_code),
found AS (
  SELECT sci_name, records, names.plain, coalesce(spelled.code, older.code) AS species_code,
    CASE WHEN spelled.code IS NOT NULL THEN 'spelling' WHEN older.code IS NOT NULL THEN 'old_name' ELSE 'unknown' END AS status
  FROM names LEFT JOIN spelled USING (plain) LEFT JOIN older USING (plain)
),
distances AS (
  SELECT sci_name, levenshtein(found.plain, listed.plain) AS distance, scientific_name FROM found, listed WHERE status = 'unknown'
),
nearest AS (
  SELECT sci_name, distance, list_sort(list(DISTINCT scientific_name)) AS suggestions FROM distances
  GROUP BY sci_name, distance QUALIFY distance = min(distance) OVER (PARTITION BY sci_name)
)
SELECT sci_name, records, status, species_code, distance::INTEGER AS distance, suggestions FROM found LEFT JOIN nearest USING (sci_name)
