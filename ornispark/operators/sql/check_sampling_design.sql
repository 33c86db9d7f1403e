SELECT unit, subunit, site, year, agriculture, CAST(count(DISTINCT point_name) AS INTEGER) AS point_count
FROM survey_rows GROUP BY unit, subunit, site, year, agriculture HAVING count(DISTINCT point_name) <> 3
