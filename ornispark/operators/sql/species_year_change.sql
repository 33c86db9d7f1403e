WITH u AS (SELECT DISTINCT * FROM survey_rows),
tot AS (SELECT u.unit, s.species_code, u.year, sum((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0) + coalesce(rad_over_250, 0))) AS ind FROM u JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON u.sci_name = s.scientific_name GROUP BY ALL),
yrs AS (SELECT unit, year, lag(year) OVER (PARTITION BY unit ORDER BY year) AS prev_year FROM (SELECT DISTINCT unit, year FROM u)),
sp AS (SELECT DISTINCT unit, species_code FROM tot),
g AS (SELECT sp.unit, sp.species_code, yrs.year, yrs.prev_year FROM sp JOIN yrs ON sp.unit = yrs.unit)
SELECT g.unit, g.species_code, g.year, CAST(coalesce(c.ind, 0) AS BIGINT) AS individuals, g.prev_year,
       CAST(CASE WHEN g.prev_year IS NOT NULL THEN coalesce(p.ind, 0) END AS BIGINT) AS prev_individuals,
       CAST(coalesce(c.ind, 0) - CASE WHEN g.prev_year IS NOT NULL THEN coalesce(p.ind, 0) END AS BIGINT) AS change
FROM g LEFT JOIN tot c ON c.unit = g.unit AND c.species_code = g.species_code AND c.year = g.year
LEFT JOIN tot p ON p.unit = g.unit AND p.species_code = g.species_code AND p.year = g.prev_year
