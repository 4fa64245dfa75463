SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit, loaded_at
FROM stored_cells
WHERE (tab_code = 'TEST') IS NOT TRUE
