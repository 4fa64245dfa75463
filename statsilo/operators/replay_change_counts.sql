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
allrows AS (SELECT dataset_id, tab_code, area_code, category_code, time_code, value_raw, unit, batch_id, 1 AS src, bs
  FROM ordered
  UNION ALL
  SELECT dataset_id, tab_code, area_code, category_code, time_code, value_raw, unit, NULL, 0, NULL
  FROM stored_cells),
k AS (SELECT batch_id, src, lag(src) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY src, bs, batch_id) AS psrc, lag({'v': value_raw, 'u': unit}) OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY src, bs, batch_id) AS prev, {'v': value_raw, 'u': unit} AS cur
  FROM allrows),
cnt AS (SELECT batch_id, count(*) FILTER (WHERE psrc IS NULL) AS inserted, count(*) FILTER (WHERE psrc IS NOT NULL AND prev IS DISTINCT FROM cur) AS updated, count(*) FILTER (WHERE psrc IS NOT NULL AND prev IS NOT DISTINCT FROM cur) AS unchanged
  FROM k
  WHERE src = 1
  GROUP BY batch_id),
conf AS (SELECT batch_id, dataset_id, tab_code, area_code, category_code, time_code
  FROM load_batches
  WHERE dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL
  GROUP BY batch_id, dataset_id, tab_code, area_code, category_code, time_code
  HAVING count(DISTINCT {'v': value_raw, 'u': unit}) > 1),
q AS (SELECT b.batch_id, count(*) AS quarantined
  FROM load_batches b
  WHERE NOT (dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL) OR EXISTS (SELECT 1
    FROM conf c
    WHERE c.batch_id = b.batch_id AND c.dataset_id = b.dataset_id AND c.tab_code = b.tab_code AND c.area_code = b.area_code AND c.category_code = b.category_code AND c.time_code = b.time_code)
  GROUP BY b.batch_id)
SELECT i.batch_id, CAST(row_number() OVER (ORDER BY i.bs, i.batch_id) AS INTEGER) AS seq, coalesce(c.inserted, 0) AS inserted, coalesce(c.updated, 0) AS updated, coalesce(c.unchanged, 0) AS unchanged, coalesce(q.quarantined, 0) AS quarantined
FROM info i
LEFT
JOIN cnt c USING (batch_id)
LEFT
JOIN q USING (batch_id)
