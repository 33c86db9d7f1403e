WITH v AS (SELECT campaign, unit, subunit, site, point_name, date, bool_or(sci_name IS NOT NULL) AS has_species
           FROM survey_rows GROUP BY ALL)
SELECT DISTINCT record_id, reason FROM (
  SELECT record_id, 'empty_with_count' AS reason FROM survey_rows WHERE sci_name IS NULL AND (coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0) + coalesce(rad_over_250, 0)) <> 0
  UNION ALL SELECT r.record_id, 'empty_with_species' FROM survey_rows r JOIN v
    ON r.campaign IS NOT DISTINCT FROM v.campaign AND r.unit IS NOT DISTINCT FROM v.unit AND r.subunit IS NOT DISTINCT FROM v.subunit
   AND r.site IS NOT DISTINCT FROM v.site AND r.point_name IS NOT DISTINCT FROM v.point_name AND r.date IS NOT DISTINCT FROM v.date
    WHERE r.sci_name IS NULL AND v.has_species
  UNION ALL SELECT record_id, 'species_without_count' FROM survey_rows WHERE sci_name IS NOT NULL AND (coalesce(rad_0_20, 0) + coalesce(rad_20_100, 0) + coalesce(rad_100_250, 0) + coalesce(rad_over_250, 0)) <= 0)
