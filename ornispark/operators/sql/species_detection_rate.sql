WITH r AS (SELECT *, coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE), make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10 WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15)) AS event_date FROM survey_rows),
u AS (SELECT unit, count(DISTINCT (campaign, season, unit, subunit, site, point_name, event_date)) AS unit_visits FROM r GROUP BY unit),
s AS (SELECT r.unit, s.species_code, count(DISTINCT (campaign, season, unit, subunit, site, point_name, event_date)) AS visits_with_species
      FROM r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name GROUP BY ALL)
SELECT s.unit, s.species_code, s.visits_with_species, u.unit_visits, s.visits_with_species / u.unit_visits AS detection_rate
FROM s JOIN u ON s.unit IS NOT DISTINCT FROM u.unit
