WITH RECURSIVE r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows), loc AS (SELECT * FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
lp AS (SELECT unit, subunit, site, point_name, arg_min((latitude, longitude, year), (-year, latitude, longitude)) AS c
       FROM loc GROUP BY ALL),
pts AS (SELECT unit, subunit, site, point_name, c[1] AS latitude, c[2] AS longitude, c[3] AS year, (6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(c[1])) ^ 2)) * cos(radians(c[1])) * cos(radians(c[2])) AS x, (6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(c[1])) ^ 2)) * cos(radians(c[1])) * sin(radians(c[2])) AS y, (6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(c[1])) ^ 2)) * 0.9933056200098587 * sin(radians(c[1])) AS z FROM lp),
n AS (SELECT row_number() OVER () AS id, * FROM pts),
e AS (SELECT a.id AS src, b.id AS dst FROM n a JOIN n b ON CASE WHEN abs(a.latitude) <= 90 AND abs(b.latitude) <= 90 THEN 12742000.0 * asin(least(1.0, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) / 12742000.0)) END <= 100),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst),
comp AS (SELECT src, min(dst) AS label FROM (SELECT src, dst FROM reach UNION SELECT id, id FROM n) GROUP BY src),
sz AS (SELECT c.label, count(*) AS cluster_size, min(n.point_name) AS cluster_first FROM comp c JOIN n ON n.id = c.src GROUP BY c.label)
SELECT n.unit, n.subunit, n.site, n.point_name, CAST(sz.cluster_size AS INTEGER) AS cluster_size, sz.cluster_first
FROM n JOIN comp c ON c.src = n.id JOIN sz ON sz.label = c.label
