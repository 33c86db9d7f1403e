WITH r AS (SELECT record_id, unit, subunit, site, point_name, year, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
d AS (SELECT * FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
lat_mode AS (SELECT unit, subunit, site, point_name, year, latitude AS m FROM (
    SELECT unit, subunit, site, point_name, year, latitude, row_number() OVER (PARTITION BY unit, subunit, site, point_name, year ORDER BY count(*) DESC, latitude) AS rn
    FROM d GROUP BY unit, subunit, site, point_name, year, latitude) WHERE rn = 1),
lon_mode AS (SELECT unit, subunit, site, point_name, year, longitude AS m FROM (
    SELECT unit, subunit, site, point_name, year, longitude, row_number() OVER (PARTITION BY unit, subunit, site, point_name, year ORDER BY count(*) DESC, longitude) AS rn
    FROM d GROUP BY unit, subunit, site, point_name, year, longitude) WHERE rn = 1)
SELECT r.record_id,
       CASE WHEN (r.latitude IS NULL OR r.longitude IS NULL) AND a.m IS NOT NULL THEN a.m ELSE r.latitude END AS latitude,
       CASE WHEN (r.latitude IS NULL OR r.longitude IS NULL) AND o.m IS NOT NULL THEN o.m ELSE r.longitude END AS longitude
FROM r
LEFT JOIN lat_mode a ON r.unit IS NOT DISTINCT FROM a.unit AND r.subunit IS NOT DISTINCT FROM a.subunit AND r.site IS NOT DISTINCT FROM a.site AND r.point_name IS NOT DISTINCT FROM a.point_name AND r.year IS NOT DISTINCT FROM a.year
LEFT JOIN lon_mode o ON r.unit IS NOT DISTINCT FROM o.unit AND r.subunit IS NOT DISTINCT FROM o.subunit AND r.site IS NOT DISTINCT FROM o.site AND r.point_name IS NOT DISTINCT FROM o.point_name AND r.year IS NOT DISTINCT FROM o.year
