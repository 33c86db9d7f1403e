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
           FROM melted m JOIN fam f ON starts_with(m.column_name, f.prefix) WHERE m.flag = 1), dom(trait_table, value) AS (VALUES
  ('migration_type', 'resident'), ('migration_type', 'long-range migrant'), ('migration_type', 'short-range migrant'), ('migration_type', 'nomadic'),
  ('presence_il', 'vagrant'), ('presence_il', 'winter visitor'), ('presence_il', 'summer visitor'), ('presence_il', 'resident'), ('presence_il', 'passage migrant'),
  ('landscape_formation', 'wet habitat'), ('landscape_formation', 'wide wadis'), ('landscape_formation', 'rural landscape'),
  ('landscape_formation', 'plains and valleys'), ('landscape_formation', 'mountainous area'), ('landscape_formation', 'cliffs'),
  ('landscape_formation', 'rocks and stony ground'), ('landscape_formation', 'urban space'), ('landscape_formation', 'sand dunes'),
  ('vegetation_formation', 'reedbed and sedges'), ('vegetation_formation', 'gardens and parks'), ('vegetation_formation', 'etsiya park forest'),
  ('vegetation_formation', 'forest'), ('vegetation_formation', 'Mediterranean maquis'), ('vegetation_formation', 'low shrubland'),
  ('vegetation_formation', 'herbaceous'), ('vegetation_formation', 'high shrubland'), ('vegetation_formation', 'plantations'),
  ('vegetation_formation', 'field crops'),
  ('vegetation_density', 'high'), ('vegetation_density', 'medium'), ('vegetation_density', 'low'),
  ('nesting_ground', 'trees'), ('nesting_ground', 'bushes'), ('nesting_ground', 'cliffs'), ('nesting_ground', 'ground'),
  ('nesting_ground', 'ruins'), ('nesting_ground', 'dirt cliffs'), ('nesting_ground', 'reedbed and sedges'), ('nesting_ground', 'buildings'),
  ('diet_type', 'omnivore'), ('diet_type', 'herbivore'), ('diet_type', 'piscivore'), ('diet_type', 'invertebrates'),
  ('diet_type', 'terrestrial vertebrates'), ('diet_type', 'scavenger'),
  ('foraging_ground', 'land'), ('foraging_ground', 'trees and bushes'), ('foraging_ground', 'air'), ('foraging_ground', 'water'),
  ('zoogeographic_zone', 'Mediterranean'), ('zoogeographic_zone', 'Irano-Turanian'), ('zoogeographic_zone', 'Sudanese'),
  ('zoogeographic_zone', 'Alpine'), ('zoogeographic_zone', 'Saharo-Arabian')),
labelled AS (SELECT o.species_code, o.trait_table, coalesce(lm.mapped, lower(trim(translate(o.raw_label, '_.', '  ')))) AS label
             FROM onehot o LEFT JOIN label_map lm ON lm.input = lower(trim(translate(o.raw_label, '_.', '  ')))
             UNION ALL
             SELECT DISTINCT species_code, 'presence_il', tok FROM (
               SELECT species_code, trim(unnest(string_split(lower(presence_il), ','))) AS tok FROM matched) WHERE tok <> ''),
links AS (SELECT DISTINCT l.species_code, l.trait_table, l.label AS value FROM labelled l
          JOIN dom d ON d.trait_table = l.trait_table AND d.value = l.label)
SELECT species_code, trait_table, value FROM links
