WITH r AS (
  SELECT unit, subunit, site, point_name,
         CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(lat) AS DOUBLE) END AS la,
         CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(lon) AS DOUBLE) END AS lo
  FROM survey_rows)
SELECT unit, subunit, site, point_name FROM r GROUP BY unit, subunit, site, point_name
HAVING NOT bool_or(la IS NOT NULL AND lo IS NOT NULL)
