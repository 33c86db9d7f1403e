WITH fam(prefix, trait_table) AS (VALUES ('migrationtype_', 'migration_type'), ('landscapeformation_', 'landscape_formation'),
  ('vegetationformation_', 'vegetation_formation'), ('vegetationdensity_', 'vegetation_density'), ('nestlocation_', 'nesting_ground'),
  ('diettype_', 'diet_type'), ('foragingground_', 'foraging_ground'), ('zoogeozone_', 'zoogeographic_zone')),
cols AS (SELECT column_name FROM (DESCRIBE trait_sheet)),
c AS (SELECT cols.column_name, f.trait_table, substr(cols.column_name, length(f.prefix) + 1) AS raw_label
      FROM cols JOIN fam f ON starts_with(cols.column_name, f.prefix))
SELECT c.column_name, c.trait_table, coalesce(lm.mapped, lower(trim(translate(c.raw_label, '_.', '  ')))) AS label
FROM c LEFT JOIN label_map lm ON lm.input = lower(trim(translate(c.raw_label, '_.', '  ')))
