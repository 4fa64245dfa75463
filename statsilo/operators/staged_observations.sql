SELECT dataset_id, tab_code, area_code, category_code, time_code, make_date(CAST(substr(time_code, 1, 4) AS INTEGER), CAST(substr(time_code, 7, 2) AS INTEGER), 1) AS period, value AS index_value, value_raw, unit, loaded_at
FROM stored_cells
