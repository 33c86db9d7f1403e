SELECT CASE WHEN CAST(record_id AS VARCHAR) = '' THEN NULL ELSE CAST(record_id AS VARCHAR) END AS record_id,
       CASE WHEN CAST(unit AS VARCHAR) = '' THEN NULL ELSE CAST(unit AS VARCHAR) END AS unit,
       CASE WHEN CAST(subunit AS VARCHAR) = '' THEN NULL ELSE CAST(subunit AS VARCHAR) END AS subunit,
       CASE WHEN CAST(site AS VARCHAR) = '' THEN NULL ELSE CAST(site AS VARCHAR) END AS site,
       CASE WHEN CAST(point_name AS VARCHAR) = '' THEN NULL ELSE CAST(point_name AS VARCHAR) END AS point_name,
       CASE WHEN CAST(campaign AS VARCHAR) = '' THEN NULL ELSE CAST(campaign AS VARCHAR) END AS campaign,
       CASE WHEN CAST(season AS VARCHAR) = '' THEN NULL ELSE CAST(season AS VARCHAR) END AS season,
       CASE WHEN CAST(year AS VARCHAR) = '' THEN NULL ELSE CAST(year AS VARCHAR) END AS year,
       CASE WHEN CAST(date AS VARCHAR) = '' THEN NULL ELSE CAST(date AS VARCHAR) END AS date,
       CASE WHEN CAST(time AS VARCHAR) = '' THEN NULL ELSE CAST(time AS VARCHAR) END AS time,
       CASE WHEN CAST(lat AS VARCHAR) = '' THEN NULL ELSE CAST(lat AS VARCHAR) END AS lat,
       CASE WHEN CAST(lon AS VARCHAR) = '' THEN NULL ELSE CAST(lon AS VARCHAR) END AS lon,
       CASE WHEN CAST(habitat AS VARCHAR) = '' THEN NULL ELSE CAST(habitat AS VARCHAR) END AS habitat,
       CASE WHEN CAST(agriculture AS VARCHAR) = '' THEN NULL ELSE CAST(agriculture AS VARCHAR) END AS agriculture,
       CASE WHEN CAST(settlements AS VARCHAR) = '' THEN NULL ELSE CAST(settlements AS VARCHAR) END AS settlements,
       CASE WHEN CAST(dunes AS VARCHAR) = '' THEN NULL ELSE CAST(dunes AS VARCHAR) END AS dunes,
       CASE WHEN CAST(land_use AS VARCHAR) = '' THEN NULL ELSE CAST(land_use AS VARCHAR) END AS land_use,
       CASE WHEN CAST(sci_name AS VARCHAR) = '' THEN NULL ELSE CAST(sci_name AS VARCHAR) END AS sci_name,
       CASE WHEN CAST(species_code AS VARCHAR) = '' THEN NULL ELSE CAST(species_code AS VARCHAR) END AS species_code,
       CASE WHEN CAST(rad_0_20 AS VARCHAR) = '' THEN NULL ELSE CAST(rad_0_20 AS VARCHAR) END AS rad_0_20,
       CASE WHEN CAST(rad_20_100 AS VARCHAR) = '' THEN NULL ELSE CAST(rad_20_100 AS VARCHAR) END AS rad_20_100,
       CASE WHEN CAST(rad_100_250 AS VARCHAR) = '' THEN NULL ELSE CAST(rad_100_250 AS VARCHAR) END AS rad_100_250,
       CASE WHEN CAST(rad_over_250 AS VARCHAR) = '' THEN NULL ELSE CAST(rad_over_250 AS VARCHAR) END AS rad_over_250,
       CASE WHEN CAST(total_count AS VARCHAR) = '' THEN NULL ELSE CAST(total_count AS VARCHAR) END AS total_count,
       CASE WHEN CAST(count_under_250 AS VARCHAR) = '' THEN NULL ELSE CAST(count_under_250 AS VARCHAR) END AS count_under_250,
       CASE WHEN CAST(protocol AS VARCHAR) = '' THEN NULL ELSE CAST(protocol AS VARCHAR) END AS protocol,
       CASE WHEN CAST(interaction AS VARCHAR) = '' THEN NULL ELSE CAST(interaction AS VARCHAR) END AS interaction,
       CASE WHEN CAST(pilot AS VARCHAR) = '' THEN NULL ELSE CAST(pilot AS VARCHAR) END AS pilot,
       CASE WHEN CAST(weather_desc AS VARCHAR) = '' THEN NULL ELSE CAST(weather_desc AS VARCHAR) END AS weather_desc,
       CASE WHEN CAST(temperature AS VARCHAR) = '' THEN NULL ELSE CAST(temperature AS VARCHAR) END AS temperature,
       CASE WHEN CAST(wind AS VARCHAR) = '' THEN NULL ELSE CAST(wind AS VARCHAR) END AS wind,
       CASE WHEN CAST(precipitation AS VARCHAR) = '' THEN NULL ELSE CAST(precipitation AS VARCHAR) END AS precipitation,
       CASE WHEN CAST(clouds AS VARCHAR) = '' THEN NULL ELSE CAST(clouds AS VARCHAR) END AS clouds,
       CASE WHEN CAST(disturbances AS VARCHAR) = '' THEN NULL ELSE CAST(disturbances AS VARCHAR) END AS disturbances,
       CASE WHEN CAST(monitors_name AS VARCHAR) = '' THEN NULL ELSE CAST(monitors_name AS VARCHAR) END AS monitors_name,
       CASE WHEN CAST(notes AS VARCHAR) = '' THEN NULL ELSE CAST(notes AS VARCHAR) END AS notes,
       CASE WHEN CAST(comment_weather AS VARCHAR) = '' THEN NULL ELSE CAST(comment_weather AS VARCHAR) END AS comment_weather,
       CASE WHEN CAST(comment_disturbances AS VARCHAR) = '' THEN NULL ELSE CAST(comment_disturbances AS VARCHAR) END AS comment_disturbances,
       CASE WHEN CAST(protocol_version AS VARCHAR) = '' THEN NULL ELSE CAST(protocol_version AS VARCHAR) END AS protocol_version,
       CASE WHEN CAST(established AS VARCHAR) = '' THEN NULL ELSE CAST(established AS VARCHAR) END AS established,
       strftime(uploaded_at, '%Y-%m-%dT%H:%M:%S.%f') AS uploaded_at
FROM survey_rows
