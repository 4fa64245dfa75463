WITH clean AS (SELECT batch_id, dataset_id, tab_code, area_code, category_code, time_code, any_value(value_raw) AS value_raw, any_value(unit) AS unit
  FROM load_batches
  WHERE dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
  GROUP BY batch_id, dataset_id, tab_code, area_code, category_code, time_code
  HAVING count(DISTINCT {'v': value_raw, 'u': unit}) = 1),
w AS (SELECT batch_id, count(*) AS rows_written
  FROM clean
  GROUP BY batch_id)
SELECT b.batch_id, min(dataset_id) AS dataset_id, count(DISTINCT time_code) AS months, max(time_code) AS newest_month, min(time_code) AS oldest_month, count(*) AS rows_read, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(value_raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_raw, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) IS NULL) AS null_values, coalesce(any_value(w.rows_written), 0) AS rows_written
FROM load_batches b
LEFT
JOIN w USING (batch_id)
GROUP BY b.batch_id
