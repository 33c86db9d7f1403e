WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
c AS (SELECT *, CAST(floor(latitude * 10000.0) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10000.0) AS BIGINT) AS cell_lon
      FROM r WHERE unit IS NOT NULL AND site IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT cell_lat, cell_lon, CAST(count(DISTINCT (unit, site)) AS INTEGER) AS site_count,
       list_sort(list_distinct(list(unit || ' / ' || site))) AS sites, count(*) AS row_count
FROM c GROUP BY cell_lat, cell_lon HAVING count(DISTINCT (unit, site)) > 1
