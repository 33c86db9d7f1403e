WITH v AS (
  SELECT 'survey_rows' AS table_name, 'habitat' AS column_name, habitat AS value FROM survey_rows WHERE habitat NOT IN ('Basalt', 'Limestone', 'Slope', 'Wadi')
  UNION ALL SELECT 'survey_rows', 'dunes', dunes FROM survey_rows WHERE dunes NOT IN ('Shifting', 'Semi-shifting')
  UNION ALL SELECT 'survey_rows', 'land_use', land_use FROM survey_rows WHERE land_use NOT IN ('Bedouin Agriculture', 'KKL Plantings', 'Natural Loess')
  UNION ALL SELECT 'survey_rows', 'agriculture', agriculture FROM survey_rows WHERE agriculture NOT IN ('Near', 'Far')
  UNION ALL SELECT 'survey_rows', 'settlements', settlements FROM survey_rows WHERE settlements NOT IN ('Near', 'Far')
  UNION ALL SELECT 'survey_rows', 'weather_desc', weather_desc FROM survey_rows WHERE weather_desc NOT IN
    ('cloudy', 'clear', 'cool', 'cloudy_light.rain', 'clear_warm', 'part.cloudy', 'cloudy_cool', 'nice', 'light.clouds',
     'clear_light.wind', 'clear_hot', 'light.rain', 'nice_no.wind', 'windy.rain_bursts')
  UNION ALL SELECT 'survey_rows', 'lat', lat FROM survey_rows WHERE lat IS NOT NULL AND NOT coalesce(abs(CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END) <= 90, false)
  UNION ALL SELECT 'survey_rows', 'lon', lon FROM survey_rows WHERE lon IS NOT NULL AND NOT coalesce(abs(CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END) <= 180, false)
  UNION ALL SELECT 'taxonomy_releases', 'category', category FROM taxonomy_releases
    WHERE category NOT IN ('species', 'issf', 'spuh', 'slash', 'hybrid', 'form', 'domestic', 'intergrade')
  UNION ALL SELECT 'taxonomy_releases', 'species_code', species_code FROM taxonomy_releases WHERE length(species_code) > 10)
SELECT table_name, column_name, value, count(*) AS row_count FROM v GROUP BY ALL
