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
m AS (SELECT time_code, count(*) AS batch_keys
  FROM nclean
  GROUP BY time_code),
st AS (SELECT s.time_code, count(*) AS stored_before, count(*) FILTER (WHERE NOT EXISTS (SELECT 1
      FROM nclean c
      WHERE c.dataset_id = s.dataset_id AND c.tab_code = s.tab_code AND c.area_code = s.area_code AND c.category_code = s.category_code AND c.time_code = s.time_code)) AS survivors
  FROM stored_cells s
  WHERE s.time_code IN (SELECT time_code
    FROM m)
  GROUP BY s.time_code)
SELECT m.time_code, m.batch_keys, coalesce(st.stored_before, 0) AS stored_before, coalesce(st.survivors, 0) AS survivors, coalesce(st.survivors, 0) + m.batch_keys AS rows_after
FROM m
LEFT
JOIN st USING (time_code)
