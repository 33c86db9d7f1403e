WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
c AS (SELECT *, CAST(floor(latitude * 10000.0) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10000.0) AS BIGINT) AS cell_lon
      FROM r WHERE unit IS NOT NULL AND site IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
t AS (SELECT unit, site, cell_lat, cell_lon, CAST(count(DISTINCT point_name) AS INTEGER) AS name_count, count(*) AS row_count,
             arg_min((point_name, latitude, longitude, year), (-year, point_name, latitude, longitude)) AS tgt,
             list_sort(list_distinct(list(point_name))) AS names
      FROM c GROUP BY unit, site, cell_lat, cell_lon)
SELECT t.unit, t.site, t.cell_lat, t.cell_lon, list_filter(t.names, lambda n: n <> t.tgt[1]) AS old_names,
       t.tgt[1] AS new_name, t.tgt[2] AS latitude, t.tgt[3] AS longitude, t.tgt[4] AS year,
       (SELECT count(*) FROM c WHERE c.unit = t.unit AND c.site = t.site AND c.cell_lat = t.cell_lat AND c.cell_lon = t.cell_lon
          AND c.point_name <> t.tgt[1]) AS rows_renamed
FROM t WHERE t.name_count > 1
