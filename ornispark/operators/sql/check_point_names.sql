SELECT DISTINCT unit, subunit, site, point_name, agriculture FROM survey_rows
WHERE NOT coalesce(regexp_full_match(point_name,
  '[A-Z]{3}[0-9]+_[NF][1-3]')
  AND substr(point_name, 1, 3) = upper(substr(site, 1, 3))
  AND regexp_full_match(upper(substr(site, 1, 3)), '[A-Z]{3}')
  AND regexp_extract(point_name, '^[A-Z]{3}([0-9]+)_', 1) = regexp_extract(site, '([0-9]+)$', 1)
  AND substr(point_name, length(point_name) - 1, 1) = CASE agriculture WHEN 'Near' THEN 'N' WHEN 'Far' THEN 'F' END, false)
