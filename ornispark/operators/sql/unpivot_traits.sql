WITH matched AS (
    SELECT DISTINCT t.*, x.scientific_name AS taxon_scientific_name
    FROM (SELECT DISTINCT * FROM trait_sheet) t
    JOIN (SELECT DISTINCT species_code, category, heb_name, scientific_name FROM taxonomy_releases WHERE release_year = 2024) x
      ON t.species_code = x.species_code AND t.category = x.category
     AND (t.heb_name = x.heb_name OR t.sci_name = x.scientific_name)
), fam(prefix, trait_table) AS (VALUES ('migrationtype_', 'migration_type'), ('landscapeformation_', 'landscape_formation'),
  ('vegetationformation_', 'vegetation_formation'), ('vegetationdensity_', 'vegetation_density'), ('nestlocation_', 'nesting_ground'),
  ('diettype_', 'diet_type'), ('foragingground_', 'foraging_ground'), ('zoogeozone_', 'zoogeographic_zone')),
melted AS (UNPIVOT (SELECT species_code, COLUMNS('^(migrationtype|landscapeformation|vegetationformation|vegetationdensity|nestlocation|diettype|foragingground|zoogeozone)_')
                    FROM matched) ON COLUMNS(* EXCLUDE (species_code)) INTO NAME column_name VALUE flag),
onehot AS (SELECT m.species_code, f.trait_table, substr(m.column_name, length(f.prefix) + 1) AS raw_label
           FROM melted m JOIN fam f ON starts_with(m.column_name, f.prefix) WHERE m.flag = 1)
SELECT species_code, trait_table, raw_label FROM onehot
