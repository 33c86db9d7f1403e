SELECT r.record_id, r.sci_name AS scientific_name, coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE), make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10 WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15)) AS event_date, r.point_name, r.site, r.unit,
       CAST((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0)) AS INTEGER) AS count_under_250
FROM survey_rows r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name
WHERE r.protocol = 'A' ORDER BY event_date DESC
