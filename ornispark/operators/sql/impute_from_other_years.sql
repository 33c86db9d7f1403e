WITH r AS (SELECT record_id, unit, site, point_name, year, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
lat_mode AS (SELECT unit, site, point_name, latitude AS m FROM (
    SELECT unit, site, point_name, latitude, row_number() OVER (PARTITION BY unit, site, point_name ORDER BY count(*) DESC, latitude) AS rn
    FROM r WHERE year <> 2012 AND latitude IS NOT NULL GROUP BY unit, site, point_name, latitude) WHERE rn = 1),
lon_mode AS (SELECT unit, site, point_name, longitude AS m FROM (
    SELECT unit, site, point_name, longitude, row_number() OVER (PARTITION BY unit, site, point_name ORDER BY count(*) DESC, longitude) AS rn
    FROM r WHERE year <> 2012 AND longitude IS NOT NULL GROUP BY unit, site, point_name, longitude) WHERE rn = 1)
SELECT r.record_id, r.year,
       CASE WHEN r.year = 2012 AND a.m IS NOT NULL THEN a.m ELSE r.latitude END AS latitude,
       CASE WHEN r.year = 2012 AND o.m IS NOT NULL THEN o.m ELSE r.longitude END AS longitude
FROM r LEFT JOIN lat_mode a USING (unit, site, point_name) LEFT JOIN lon_mode o USING (unit, site, point_name)
