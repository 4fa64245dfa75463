WITH info AS (SELECT batch_id, min(fetched_at) AS bs, max(fetched_at) AS lt
  FROM load_batches
  GROUP BY batch_id),
newest AS (SELECT batch_id, lt
  FROM info ORDER BY bs DESC, batch_id DESC LIMIT 1),
nclean AS (SELECT batch_id, dataset_id, tab_code, area_code, category_code, time_code, any_value(value_raw) AS value_raw, any_value(unit) AS unit
  FROM (SELECT *
    FROM load_batches
    WHERE batch_id = (SELECT batch_id
      FROM newest))
  WHERE dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
  GROUP BY batch_id, dataset_id, tab_code, area_code, category_code, time_code
  HAVING count(DISTINCT {'v': value_raw, 'u': unit}) = 1),
k AS (SELECT CASE WHEN s.dataset_id IS NULL THEN 'inserted' WHEN {'v': s.value_raw, 'u': s.unit} IS NOT DISTINCT FROM {'v': c.value_raw, 'u': c.unit} THEN 'unchanged' ELSE 'updated' END AS kind
  FROM nclean c
  LEFT
  JOIN stored_cells s ON c.dataset_id = s.dataset_id AND c.tab_code = s.tab_code AND c.area_code = s.area_code AND c.category_code = s.category_code AND c.time_code = s.time_code)
SELECT count(*) FILTER (WHERE kind = 'inserted') AS inserted, count(*) FILTER (WHERE kind = 'updated') AS updated, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged, count(*) AS batch_rows
FROM k
