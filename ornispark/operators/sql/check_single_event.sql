SELECT campaign, season, unit, subunit, site, point_name,
       CAST(count(DISTINCT (date, time, monitors_name, weather_desc)) AS INTEGER) AS variant_count
FROM survey_rows GROUP BY campaign, season, unit, subunit, site, point_name
HAVING count(DISTINCT (date, time, monitors_name, weather_desc)) > 1
