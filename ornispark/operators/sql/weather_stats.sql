WITH v AS (SELECT campaign, unit, subunit, site, point_name, coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE), make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10 WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15)) AS event_date,
                  arg_min_null(weather_desc, record_id) AS weather_code
           FROM survey_rows GROUP BY ALL),
lookup(weather_code, weather_description) AS (VALUES
  ('cloudy', 'Cloudy'), ('clear', 'Clear'), ('cool', 'Cool'), ('cloudy_light.rain', 'Cloudy with light rain'),
  ('clear_warm', 'Clear and warm'), ('part.cloudy', 'Partly cloudy'), ('cloudy_cool', 'Cloudy and cool'),
  ('nice', 'Nice'), ('light.clouds', 'Light clouds'), ('clear_light.wind', 'Clear with light wind'),
  ('clear_hot', 'Clear and hot'), ('light.rain', 'Light rain'), ('nice_no.wind', 'Nice without wind'),
  ('windy.rain_bursts', 'Windy with rain bursts'))
SELECT v.weather_code, l.weather_description, count(*) AS event_count, min(event_date) AS first_date, max(event_date) AS last_date
FROM v JOIN lookup l USING (weather_code) GROUP BY ALL ORDER BY event_count DESC
