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
last AS (SELECT *
  FROM ordered
  QUALIFY row_number() OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code ORDER BY bs DESC, batch_id DESC) = 1)
SELECT dataset_id, tab_code, area_code, category_code, time_code, CASE WHEN regexp_full_match(regexp_replace(value_raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_raw, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END AS value, value_raw, unit, lt AS loaded_at
FROM last
UNION ALL
SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit, loaded_at
FROM stored_cells s
WHERE NOT EXISTS (SELECT 1
  FROM last l
  WHERE l.dataset_id = s.dataset_id AND l.tab_code = s.tab_code AND l.area_code = s.area_code AND l.category_code = s.category_code AND l.time_code = s.time_code)
