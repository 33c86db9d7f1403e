WITH RECURSIVE chain(start, cur, steps) AS (
  SELECT old_name, new_name, 1 FROM spelling_fixes
  UNION ALL
  SELECT c.start, f.new_name, c.steps + 1 FROM chain c JOIN spelling_fixes f ON f.old_name = c.cur
  WHERE c.steps < 64 AND f.new_name <> c.start),
final AS (SELECT start, arg_max(cur, steps) AS fixed FROM chain GROUP BY start)
SELECT t.species_code, t.release_year, t.heb_name AS heb_name_before, coalesce(f.fixed, t.heb_name) AS heb_name
FROM taxonomy_releases t LEFT JOIN final f ON t.heb_name = f.start
