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
lagged AS (SELECT *, lag(value_raw) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs, batch_id) AS old_value_raw, lag(batch_id) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs, batch_id) AS prev_batch
  FROM ordered),
rev AS (SELECT *
  FROM lagged
  WHERE prev_batch IS NOT NULL AND old_value_raw IS DISTINCT FROM value_raw AND (regexp_full_match(time_code, '[0-9]{4}00(0[1-9]|1[0-2])[0-9]{2}') AND substr(time_code, 7, 2) = substr(time_code, 9, 2))),
newest AS (SELECT batch_id, max(time_code) AS newest_month
  FROM load_batches
  WHERE (regexp_full_match(time_code, '[0-9]{4}00(0[1-9]|1[0-2])[0-9]{2}') AND substr(time_code, 7, 2) = substr(time_code, 9, 2))
  GROUP BY batch_id)
SELECT r.dataset_id, (CAST(substr(n.newest_month, 1, 4) AS INTEGER) * 12 + CAST(substr(n.newest_month, 7, 2) AS INTEGER) - 1) - (CAST(substr(r.time_code, 1, 4) AS INTEGER) * 12 + CAST(substr(r.time_code, 7, 2) AS INTEGER) - 1) AS lag_months, count(*) AS revisions, count(DISTINCT r.batch_id) AS batches
FROM rev r
JOIN newest n USING (batch_id)
GROUP BY 1, 2
