WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
k AS (SELECT *, (latitude IS NULL OR longitude IS NULL) AS unloc FROM r),
best AS (SELECT unit, subunit, site, point_name, min(unloc) AS any_loc_flag FROM k GROUP BY ALL),
yr AS (SELECT k.unit, k.subunit, k.site, k.point_name, max(k.year) AS y FROM k JOIN best b
        ON k.unit IS NOT DISTINCT FROM b.unit AND k.subunit IS NOT DISTINCT FROM b.subunit AND k.site IS NOT DISTINCT FROM b.site AND k.point_name IS NOT DISTINCT FROM b.point_name
       WHERE k.unloc = b.any_loc_flag GROUP BY ALL),
chosen AS (SELECT k.* FROM k JOIN best b
        ON k.unit IS NOT DISTINCT FROM b.unit AND k.subunit IS NOT DISTINCT FROM b.subunit AND k.site IS NOT DISTINCT FROM b.site AND k.point_name IS NOT DISTINCT FROM b.point_name
       JOIN yr ON k.unit IS NOT DISTINCT FROM yr.unit AND k.subunit IS NOT DISTINCT FROM yr.subunit AND k.site IS NOT DISTINCT FROM yr.site AND k.point_name IS NOT DISTINCT FROM yr.point_name
       WHERE k.unloc = b.any_loc_flag AND k.year = yr.y)
SELECT unit, subunit, site, point_name,
       CASE WHEN min(unloc) THEN NULL ELSE arg_min(latitude, (latitude, longitude)) END AS latitude,
       CASE WHEN min(unloc) THEN NULL ELSE arg_min(longitude, (latitude, longitude)) END AS longitude,
       arg_min_null(habitat, record_id) AS habitat_type, arg_min_null(agriculture, record_id) AS agriculture,
       arg_min_null(settlements, record_id) AS settlements, arg_min_null(dunes, record_id) AS dunes, arg_min_null(land_use, record_id) AS land_use
FROM chosen GROUP BY unit, subunit, site, point_name
