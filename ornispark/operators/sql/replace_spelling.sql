SELECT record_id, replace(unit, 'h ', ' ') AS unit, replace(site, 'h ', ' ') AS site,
       replace(point_name, 'h ', ' ') AS point_name,
       CAST((replace(unit, 'h ', ' ') IS DISTINCT FROM unit) AS INTEGER)
     + CAST((replace(site, 'h ', ' ') IS DISTINCT FROM site) AS INTEGER)
     + CAST((replace(point_name, 'h ', ' ') IS DISTINCT FROM point_name) AS INTEGER) AS changed_cells
FROM survey_rows
