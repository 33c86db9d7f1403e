WITH t AS (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY 1),
r AS (
  SELECT DISTINCT ON (record_id) *, coalesce(
    try_strptime(CASE WHEN regexp_full_match(left(date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN left(date, 10) END, '%Y-%m-%d')::date,
    try_strptime(CASE WHEN regexp_full_match(left(date, 10), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN left(date, 10) END, '%d/%m/%Y')::date,
    make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10 WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15)) AS d
  FROM survey_rows
),
l AS (
  SELECT r.*, 'agriculture' AS factor, agriculture AS level FROM r UNION ALL SELECT r.*, 'settlements', settlements FROM r
  UNION ALL SELECT r.*, 'dunes', dunes FROM r UNION ALL SELECT r.*, 'land_use', land_use FROM r
),
v AS (
  SELECT unit, factor, level, count(DISTINCT {'a': campaign, 'b': season, 'c': subunit, 'd': site, 'e': point_name, 'f': d}) AS visits
  FROM l WHERE level IS NOT NULL GROUP BY ALL
),
s AS (SELECT DISTINCT unit, t.species_code FROM r JOIN t ON sci_name = scientific_name),
n AS (
  SELECT unit, factor, level, t.species_code,
    sum(coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0) + coalesce(rad_over_250, 0)) AS n
  FROM l JOIN t ON sci_name = scientific_name WHERE level IS NOT NULL GROUP BY ALL
)
SELECT v.unit, v.factor, v.level, s.species_code, visits, coalesce(n, 0)::bigint AS individuals, coalesce(n, 0) / visits AS mean_per_visit
FROM v JOIN s USING (unit) LEFT JOIN n ON n.unit = v.unit AND n.factor = v.factor AND n.level = v.level AND n.species_code = s.species_code
