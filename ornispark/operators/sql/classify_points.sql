WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows), loc AS (SELECT * FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL), pos AS (SELECT unit, subunit, site, point_name, latitude, longitude, (6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2)) * cos(radians(latitude)) * cos(radians(longitude)) AS x, (6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2)) * cos(radians(latitude)) * sin(radians(longitude)) AS y, (6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2)) * 0.9933056200098587 * sin(radians(latitude)) AS z FROM (SELECT DISTINCT unit, subunit, site, point_name, latitude, longitude FROM loc)),
pairs AS (SELECT a.unit, a.subunit, a.site, a.point_name, max(CASE WHEN abs(a.latitude) <= 90 AND abs(b.latitude) <= 90 THEN 12742000.0 * asin(least(1.0, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) / 12742000.0)) END) AS spread,
                 bool_or(abs(a.latitude) > 90 OR abs(b.latitude) > 90) AS bad
          FROM pos a JOIN pos b ON a.unit IS NOT DISTINCT FROM b.unit AND a.subunit IS NOT DISTINCT FROM b.subunit AND a.site IS NOT DISTINCT FROM b.site AND a.point_name IS NOT DISTINCT FROM b.point_name GROUP BY ALL),
cnt AS (SELECT unit, subunit, site, point_name, count(*) AS position_count FROM pos GROUP BY ALL),
latest AS (SELECT unit, subunit, site, point_name, arg_min((latitude, longitude, year), (-year, latitude, longitude)) AS c,
                  count(*) AS row_count, list_sort(list_distinct(list(year))) AS years FROM loc GROUP BY ALL),
s AS (SELECT c.unit, c.subunit, c.site, c.point_name, CAST(c.position_count AS INTEGER) AS position_count,
             CASE WHEN c.position_count > 1 AND NOT p.bad THEN p.spread END AS spread_m,
             CASE WHEN c.position_count = 1 THEN 'unique' WHEN p.bad OR p.spread > 100 THEN 'flagged' ELSE 'auto_corrected' END AS point_class,
             l.c[1] AS chosen_latitude, l.c[2] AS chosen_longitude, l.c[3] AS chosen_year, l.row_count, l.years
      FROM cnt c JOIN pairs p ON c.unit IS NOT DISTINCT FROM p.unit AND c.subunit IS NOT DISTINCT FROM p.subunit AND c.site IS NOT DISTINCT FROM p.site AND c.point_name IS NOT DISTINCT FROM p.point_name JOIN latest l ON c.unit IS NOT DISTINCT FROM l.unit AND c.subunit IS NOT DISTINCT FROM l.subunit AND c.site IS NOT DISTINCT FROM l.site AND c.point_name IS NOT DISTINCT FROM l.point_name)
SELECT unit, subunit, site, point_name, position_count, spread_m, point_class FROM s
