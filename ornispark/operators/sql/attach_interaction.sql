WITH matched AS (
    SELECT DISTINCT t.*, x.scientific_name AS taxon_scientific_name
    FROM (SELECT DISTINCT * FROM trait_sheet) t
    JOIN (SELECT DISTINCT species_code, category, heb_name, scientific_name FROM taxonomy_releases WHERE release_year = 2024) x
      ON t.species_code = x.species_code AND t.category = x.category
     AND (t.heb_name = x.heb_name OR t.sci_name = x.scientific_name)
)
SELECT m.species_code, coalesce(bool_or(i.final_flag = 1), false) AS associated_with_sampled_habitats,
       CASE WHEN count(i.comments) > 0 THEN array_to_string(list_sort(list_distinct(list(i.comments))), ' | ') END AS comment
FROM matched m LEFT JOIN interaction_sheet i ON i.sci_name = m.taxon_scientific_name
GROUP BY m.species_code
