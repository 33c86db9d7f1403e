WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
c AS (SELECT *, CAST(floor(latitude * 10000.0) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10000.0) AS BIGINT) AS cell_lon
      FROM r WHERE unit IS NOT NULL AND site IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
t AS (SELECT unit, site, cell_lat, cell_lon, CAST(count(DISTINCT point_name) AS INTEGER) AS name_count, count(*) AS row_count,
             arg_min((point_name, latitude, longitude, year), (-year, point_name, latitude, longitude)) AS tgt,
             list_sort(list_distinct(list(point_name))) AS names
      FROM c GROUP BY unit, site, cell_lat, cell_lon),
k AS (SELECT *, CAST(floor(latitude * 10000.0) AS BIGINT) AS cl, CAST(floor(longitude * 10000.0) AS BIGINT) AS co FROM r)
SELECT k.record_id, k.unit, k.subunit, k.site,
       CASE WHEN t.name_count > 1 THEN t.tgt[1] ELSE k.point_name END AS point_name,
       CASE WHEN t.name_count > 1 THEN t.tgt[2] ELSE k.latitude END AS latitude,
       CASE WHEN t.name_count > 1 THEN t.tgt[3] ELSE k.longitude END AS longitude,
       coalesce(t.name_count > 1 AND k.point_name <> t.tgt[1], false) AS renamed
FROM k LEFT JOIN t ON k.unit = t.unit AND k.site = t.site AND k.cl = t.cell_lat AND k.co = t.cell_lon
