SELECT dataset_id, tab_code, count(*) AS n_rows, max(loaded_at) AS last_loaded_at
FROM stored_cells
GROUP BY dataset_id, tab_code
