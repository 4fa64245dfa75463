SELECT 'dataset_id' AS column_name, count(*) FILTER (WHERE dataset_id IS NULL) AS failures, count(*) FILTER (WHERE dataset_id IS NULL) = 0 AS passed
FROM stored_cells
UNION ALL
SELECT 'tab_code' AS column_name, count(*) FILTER (WHERE tab_code IS NULL) AS failures, count(*) FILTER (WHERE tab_code IS NULL) = 0 AS passed
FROM stored_cells
UNION ALL
SELECT 'area_code' AS column_name, count(*) FILTER (WHERE area_code IS NULL) AS failures, count(*) FILTER (WHERE area_code IS NULL) = 0 AS passed
FROM stored_cells
UNION ALL
SELECT 'category_code' AS column_name, count(*) FILTER (WHERE category_code IS NULL) AS failures, count(*) FILTER (WHERE category_code IS NULL) = 0 AS passed
FROM stored_cells
UNION ALL
SELECT 'time_code' AS column_name, count(*) FILTER (WHERE time_code IS NULL) AS failures, count(*) FILTER (WHERE time_code IS NULL) = 0 AS passed
FROM stored_cells
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS failures, count(*) FILTER (WHERE loaded_at IS NULL) = 0 AS passed
FROM stored_cells
