WITH sy AS (SELECT DISTINCT unit, subunit, site, year FROM survey_rows),
p AS (SELECT DISTINCT unit, subunit, site, point_name FROM survey_rows),
e AS (SELECT p.unit, p.subunit, p.site, p.point_name, sy.year FROM p JOIN sy
      ON p.unit IS NOT DISTINCT FROM sy.unit AND p.subunit IS NOT DISTINCT FROM sy.subunit AND p.site IS NOT DISTINCT FROM sy.site)
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM survey_rows r WHERE r.unit IS NOT DISTINCT FROM e.unit
  AND r.subunit IS NOT DISTINCT FROM e.subunit AND r.site IS NOT DISTINCT FROM e.site
  AND r.point_name IS NOT DISTINCT FROM e.point_name AND r.year IS NOT DISTINCT FROM e.year)
