SELECT b.batch_id, dataset_id, tab_code, area_code, category_code, time_code, value_raw, fetched_at, CAST(floor(epoch(fetched_at) - epoch(s)) AS BIGINT) AS delay_seconds
FROM load_batches b
JOIN (SELECT batch_id, min(fetched_at) AS s
  FROM load_batches
  GROUP BY batch_id) f USING (batch_id)
WHERE fetched_at > s + INTERVAL 24 HOURS
