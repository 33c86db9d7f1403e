SELECT sci_name AS scientific_name, campaign AS campaign_code, year, season, unit AS unit_name,
       subunit AS subunit_name, site AS site_name, point_name, lat AS latitude, lon AS longitude, notes,
       temperature, wind, precipitation, clouds, disturbances, monitors_name, agriculture, settlements, dunes,
       land_use, habitat AS habitat_type, rad_0_20 AS radius_0_20, rad_20_100 AS radius_20_100,
       rad_100_250 AS radius_100_250, rad_over_250 AS radius_over_250, interaction AS is_interacting,
       weather_desc AS weather_code, date AS event_date, time AS start_time, protocol AS first_five_mins,
       pilot AS is_pilot
FROM survey_rows
