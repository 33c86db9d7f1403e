SELECT DISTINCT species_code, scientific_name, category, release_year AS version_year,
       release_year = (SELECT max(release_year) FROM taxonomy_releases) AS is_current
FROM taxonomy_releases WHERE release_year = (SELECT max(release_year) FROM taxonomy_releases)
