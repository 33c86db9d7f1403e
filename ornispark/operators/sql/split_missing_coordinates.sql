SELECT record_id, lat, lon FROM survey_rows
WHERE CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END IS NULL OR CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END IS NULL
