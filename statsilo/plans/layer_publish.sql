SELECT 'staging' AS layer, 'stg_observations' AS object_name, 'view' AS kind, count(*) AS row_count
FROM stored_cells
