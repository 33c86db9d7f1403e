WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows)
SELECT DISTINCT record_id, column_name FROM (
  SELECT record_id, 'unit' AS column_name FROM r WHERE unit IS NULL
  UNION ALL SELECT record_id, 'site' FROM r WHERE site IS NULL
  UNION ALL SELECT record_id, 'point_name' FROM r WHERE point_name IS NULL
  UNION ALL SELECT record_id, 'campaign' FROM r WHERE campaign IS NULL
  UNION ALL SELECT record_id, 'year' FROM r WHERE year IS NULL
  UNION ALL SELECT record_id, 'latitude' FROM r WHERE latitude IS NULL
  UNION ALL SELECT record_id, 'longitude' FROM r WHERE longitude IS NULL)
