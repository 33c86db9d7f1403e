WITH r AS (SELECT *, row_number() OVER () AS rid, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lat) AS DOUBLE) * 1e6, 0) / 1e6 END AS latitude, CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round_even(CAST(trim(lon) AS DOUBLE) * 1e6, 0) / 1e6 END AS longitude FROM survey_rows),
m AS (SELECT r.rid, c.rule_id, c.new_name FROM r JOIN correction_rules c
      ON (c.unit IS NULL OR r.unit = c.unit) AND (c.site IS NULL OR r.site = c.site) AND (c.point_name IS NULL OR r.point_name = c.point_name)
      WHERE c.near_lat IS NOT NULL AND c.near_lon IS NOT NULL AND c.tolerance IS NOT NULL AND c.new_name IS NOT NULL
        AND (c.years IS NULL OR list_contains(c.years, r.year))
        AND abs(r.latitude - c.near_lat) < c.tolerance AND abs(r.longitude - c.near_lon) < c.tolerance),
best AS (SELECT rid, arg_max(new_name, rule_id) AS nn FROM m GROUP BY rid)
SELECT r.record_id, coalesce(b.nn, r.point_name) AS point_name FROM r LEFT JOIN best b USING (rid)
