WITH r AS (SELECT *, coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE), make_date(year, CASE season WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 7 WHEN 'Fall' THEN 10 WHEN 'Autumn' THEN 10 WHEN 'Winter' THEN 1 ELSE 6 END, 15)) AS event_date,
                  CASE WHEN trim(monitors_name) NOT IN ('', 'unknown') THEN trim(monitors_name) END AS obs
           FROM (SELECT DISTINCT * FROM survey_rows))
SELECT unit, year,
       count(DISTINCT (campaign, season, unit, subunit, site, point_name, event_date)) AS visits,
       count(DISTINCT (unit, subunit, site, point_name)) AS points,
       count(DISTINCT obs) AS observers, count(*) AS records
FROM r GROUP BY unit, year
