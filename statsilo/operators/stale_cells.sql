WITH info AS (SELECT batch_id, min(fetched_at) AS bs, max(fetched_at) AS lt
  FROM load_batches
  GROUP BY batch_id),
pairs AS (SELECT DISTINCT dataset_id, batch_id
  FROM load_batches),
nb AS (SELECT p.dataset_id, p.batch_id
  FROM pairs p
  JOIN info i USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY p.dataset_id ORDER BY i.bs DESC, p.batch_id DESC) = 1),
clean AS (SELECT batch_id, dataset_id, tab_code, area_code, category_code, time_code, any_value(value_raw) AS value_raw, any_value(unit) AS unit
  FROM (SELECT b.*
    FROM load_batches b
    JOIN nb ON nb.dataset_id = b.dataset_id AND nb.batch_id = b.batch_id)
  WHERE dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
  GROUP BY batch_id, dataset_id, tab_code, area_code, category_code, time_code
  HAVING count(DISTINCT {'v': value_raw, 'u': unit}) = 1)
SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit, loaded_at
FROM stored_cells s
WHERE EXISTS (SELECT 1
  FROM clean c
  WHERE c.dataset_id = s.dataset_id AND c.time_code = s.time_code) AND NOT EXISTS (SELECT 1
  FROM clean c
  WHERE c.dataset_id = s.dataset_id AND c.tab_code = s.tab_code AND c.area_code = s.area_code AND c.category_code = s.category_code AND c.time_code = s.time_code)
