WITH r AS (SELECT *, row_number() OVER () AS rid, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
m AS (
    SELECT r.rid, c.* FROM r JOIN correction_rules c
      ON r.unit = c.unit AND r.site = c.site AND r.point_name = c.point_name
    WHERE (c.years IS NULL OR list_contains(c.years, r.year))
      AND (c.date_contains IS NULL OR coalesce(contains(r.date, c.date_contains), false))
      AND (c.near_lat IS NULL OR coalesce(abs(r.latitude - c.near_lat) <= coalesce(c.tolerance, 0), false))
      AND (c.near_lon IS NULL OR coalesce(abs(r.longitude - c.near_lon) <= coalesce(c.tolerance, 0), false))
      AND (c.species_counts IS NULL OR coalesce(len(list_filter(c.species_counts, lambda p: p.sci_name = r.sci_name AND p.total_count = r.total_count)) > 0, false))
),
best AS (SELECT rid,
    arg_max(new_name, rule_id) FILTER (WHERE new_name IS NOT NULL) AS nn,
    arg_max(new_lat, rule_id) FILTER (WHERE new_lat IS NOT NULL) AS nla,
    arg_max(new_lon, rule_id) FILTER (WHERE new_lon IS NOT NULL) AS nlo,
    arg_max(new_time, rule_id) FILTER (WHERE new_time IS NOT NULL) AS nt
  FROM m GROUP BY rid)
SELECT r.record_id, coalesce(b.nn, r.point_name) AS point_name, coalesce(b.nla, r.latitude) AS latitude,
       coalesce(b.nlo, r.longitude) AS longitude, coalesce(b.nt, r.time) AS time
FROM r LEFT JOIN best b USING (rid)
