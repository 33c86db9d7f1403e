WITH RECURSIVE e AS (SELECT DISTINCT from_code, from_year, to_code, to_year FROM release_crosswalk),
walk(ac, ay, dc, dy, depth) AS (
  SELECT from_code, from_year, to_code, to_year, 1 FROM e
  UNION
  SELECT w.ac, w.ay, e.to_code, e.to_year, w.depth + 1 FROM walk w JOIN e ON e.from_code = w.dc AND e.from_year = w.dy
  WHERE w.depth < 50)
SELECT ac AS ancestor_code, ay AS ancestor_year, dc AS descendant_code, dy AS descendant_year, min(depth) AS depth
FROM walk GROUP BY ALL
