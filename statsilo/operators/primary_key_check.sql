SELECT batch_id, dataset_id, tab_code, area_code, category_code, time_code, count(*) AS copies, count(DISTINCT {'v': value_raw, 'u': unit}) AS distinct_values
FROM load_batches
WHERE dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
GROUP BY batch_id, dataset_id, tab_code, area_code, category_code, time_code
HAVING count(*) >= 2
