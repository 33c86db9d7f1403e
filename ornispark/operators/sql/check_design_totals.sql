WITH p AS (SELECT DISTINCT unit, subunit, site, point_name, year FROM survey_rows),
s AS (
  SELECT 'site' AS level, unit, subunit, site, year, count(*) AS point_count, 1 AS sites FROM p GROUP BY ALL
  UNION ALL SELECT 'subunit', unit, subunit, NULL, year, count(*), count(DISTINCT coalesce(site, '')) FROM p WHERE subunit IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'unit', unit, NULL, NULL, year, count(*), count(DISTINCT {'a': subunit, 'b': site}) FROM p GROUP BY ALL
)
SELECT level, unit, subunit, site, year, point_count, planned_points
FROM (SELECT *, 6 * max(sites) OVER (PARTITION BY level, unit, subunit, site) AS planned_points FROM s) WHERE point_count <> planned_points
