SELECT dataset_id, tab_code, area_code, category_code, time_code, value
FROM stored_cells
WHERE tab_code = 'TEST' AND area_code = '00000' AND time_code = '9999000101'
