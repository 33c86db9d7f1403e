WITH r AS (SELECT *, coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE), make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10 WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15)) AS event_date FROM survey_rows)
SELECT campaign AS campaign_code, unit, subunit, site, point_name, event_date,
       arg_min_null(time, record_id) AS start_time, arg_min_null(weather_desc, record_id) AS weather_code,
       arg_min_null(temperature, record_id) AS temperature, arg_min_null(wind, record_id) AS wind,
       arg_min_null(clouds, record_id) AS clouds, arg_min_null(precipitation, record_id) AS precipitation,
       arg_min_null(disturbances, record_id) AS disturbances, arg_min_null(monitors_name, record_id) AS monitors_name,
       coalesce(arg_min_null(pilot, record_id) = 'True', false) AS is_pilot
FROM r GROUP BY campaign, unit, subunit, site, point_name, event_date
