SELECT record_id, year, season,
       make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10
                                   WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15) AS season_date
FROM survey_rows
