WITH info AS (SELECT batch_id, min(fetched_at) AS bs, max(fetched_at) AS lt
  FROM load_batches
  GROUP BY batch_id),
clean AS (SELECT batch_id, dataset_id, tab_code, area_code, category_code, time_code, any_value(value_raw) AS value_raw, any_value(unit) AS unit
  FROM load_batches
  WHERE dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
  GROUP BY batch_id, dataset_id, tab_code, area_code, category_code, time_code
  HAVING count(DISTINCT {'v': value_raw, 'u': unit}) = 1),
ordered AS (SELECT c.*, i.bs, i.lt
  FROM clean c
  JOIN info i USING (batch_id)),
win AS (SELECT dataset_id, time_code
  FROM (SELECT dataset_id, code AS time_code, row_number() OVER (PARTITION BY dataset_id ORDER BY code DESC) AS rk
    FROM (SELECT DISTINCT dataset_id, code
      FROM dim_members
      WHERE dim_id = 'time' AND contains(name, '月')))
  WHERE rk <= 60),
lagged AS (SELECT *, lag(value_raw) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs, batch_id) AS old_value_raw, lag(batch_id) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs, batch_id) AS prev_batch
  FROM ordered)
SELECT dataset_id, tab_code, area_code, category_code, time_code, batch_id, old_value_raw, value_raw AS new_value_raw
FROM lagged l
WHERE prev_batch IS NOT NULL AND old_value_raw IS DISTINCT FROM value_raw AND NOT EXISTS (SELECT 1
  FROM win w
  WHERE w.dataset_id = l.dataset_id AND w.time_code = l.time_code)
