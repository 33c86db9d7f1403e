WITH t AS (SELECT DISTINCT * FROM taxonomy_releases WHERE release_year = 2024)
SELECT t.species_code, 2024 AS version_year, t.scientific_name, t.primary_com_name, t.heb_name, t.order_name,
       t.family_name, t.category, t.taxon_order, t.report_as,
       CASE WHEN t.report_as IS NULL THEN NULL ELSE t.report_as IN (SELECT species_code FROM t) END AS report_as_resolved,
       2024 = (SELECT max(release_year) FROM taxonomy_releases) AS is_current
FROM t
