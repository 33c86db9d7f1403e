SELECT record_id,
       CASE WHEN disturbances = 'harsh_weather' THEN NULL ELSE disturbances END AS disturbances,
       CASE WHEN disturbances = 'harsh_weather' THEN NULL ELSE comment_disturbances END AS comment_disturbances,
       CASE WHEN disturbances = 'harsh_weather' THEN comment_disturbances ELSE comment_weather END AS comment_weather,
       CASE WHEN disturbances = 'harsh_weather' THEN 'windy.rain_bursts' ELSE weather_desc END AS weather_desc
FROM survey_rows
