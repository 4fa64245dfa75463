SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit, loaded_at
FROM stored_cells
WHERE time_code <> (SELECT min(time_code)
  FROM stored_cells)
