WITH conf AS (SELECT batch_id, dataset_id, tab_code, area_code, category_code, time_code
  FROM load_batches
  WHERE dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
  GROUP BY batch_id, dataset_id, tab_code, area_code, category_code, time_code
  HAVING count(DISTINCT {'v': value_raw, 'u': unit}) > 1),
r AS (SELECT b.*, CASE WHEN NOT (dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL) THEN 'null_key' WHEN EXISTS (SELECT 1
    FROM conf c
    WHERE c.batch_id = b.batch_id AND c.dataset_id = b.dataset_id AND c.tab_code = b.tab_code AND c.area_code = b.area_code AND c.category_code = b.category_code AND c.time_code = b.time_code) THEN 'conflicting_key' WHEN NOT (b.tab_code IN (SELECT code
      FROM scope_codes
      WHERE dim_id = 'tab') AND b.category_code IN (SELECT code
      FROM scope_codes
      WHERE dim_id = 'cat01') AND b.area_code IN (SELECT code
      FROM scope_codes
      WHERE dim_id = 'area')) THEN 'out_of_scope' WHEN NOT (regexp_full_match(b.time_code, '[0-9]{4}00(0[1-9]|1[0-2])[0-9]{2}') AND substr(b.time_code, 7, 2) = substr(b.time_code, 9, 2)) THEN 'bad_time_code' END AS reason
  FROM load_batches b)
SELECT *
FROM r
WHERE reason IS NOT NULL
