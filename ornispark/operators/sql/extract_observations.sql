SELECT r.record_id, r.campaign AS campaign_code, r.unit, r.subunit, r.site, r.point_name, coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE), make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10 WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15)) AS event_date,
       s.species_code, CASE r.protocol WHEN 'A' THEN true WHEN 'B' THEN false END AS first_five_mins,
       coalesce(rad_0_20, 0) AS radius_0_20, coalesce(rad_20_100, 0) AS radius_20_100,
       coalesce(rad_100_250, 0) AS radius_100_250, coalesce(rad_over_250, 0) AS radius_over_250,
       CAST((coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0)) AS INTEGER) AS count_under_250, coalesce(r.interaction = 'yes', false) AS is_interacting, r.notes
FROM survey_rows r JOIN (SELECT scientific_name, min(species_code) AS species_code FROM taxonomy_releases WHERE release_year = 2024 GROUP BY scientific_name) s ON r.sci_name = s.scientific_name
