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
lagged AS (SELECT *, lag({'v': value_raw, 'u': unit}) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs, batch_id) AS prev, lag(batch_id) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs, batch_id) AS prev_batch
  FROM ordered),
ver AS (SELECT *
  FROM lagged
  WHERE prev_batch IS NULL OR prev IS DISTINCT FROM {'v': value_raw, 'u': unit})
SELECT dataset_id, tab_code, area_code, category_code, time_code, value_raw, unit, lt AS valid_from, lead(lt) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs, batch_id) AS valid_to
FROM ver
