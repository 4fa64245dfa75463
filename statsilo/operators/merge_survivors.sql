WITH info AS (SELECT batch_id, min(fetched_at) AS bs, max(fetched_at) AS lt
  FROM load_batches
  GROUP BY batch_id),
newest AS (SELECT batch_id, lt
  FROM info ORDER BY bs DESC, batch_id DESC LIMIT 1),
kb AS (SELECT dataset_id, tab_code, area_code, category_code, time_code, arg_max(value_raw, {'f': fetched_at, 'v': value_raw, 'u': unit}) AS value_raw, arg_max(unit, {'f': fetched_at, 'v': value_raw, 'u': unit}) AS unit
  FROM load_batches
  WHERE batch_id = (SELECT batch_id
    FROM newest) AND dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
  GROUP BY dataset_id, tab_code, area_code, category_code, time_code)
SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit, loaded_at
FROM stored_cells s
WHERE NOT EXISTS (SELECT 1
  FROM kb c
  WHERE c.dataset_id = s.dataset_id AND c.tab_code = s.tab_code AND c.area_code = s.area_code AND c.category_code = s.category_code AND c.time_code = s.time_code)
