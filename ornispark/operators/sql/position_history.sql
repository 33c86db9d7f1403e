WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows), loc AS (SELECT * FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT unit, subunit, site, point_name, latitude, longitude, list_sort(list_distinct(list(year))) AS years,
       array_to_string(list_transform(list_sort(list_distinct(list(year))), lambda y: format('{:04d}', y)), ';') AS years_text
FROM loc GROUP BY unit, subunit, site, point_name, latitude, longitude
