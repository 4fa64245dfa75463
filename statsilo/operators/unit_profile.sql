SELECT unit, count(*) AS n_rows, count(DISTINCT CASE WHEN dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL THEN {'d': dataset_id, 't': tab_code, 'a': area_code, 'c': category_code} END) AS n_series
FROM load_batches
GROUP BY unit
