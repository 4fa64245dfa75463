WITH replayed AS (WITH info AS (SELECT batch_id, min(fetched_at) AS bs, max(fetched_at) AS lt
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
  WHERE l.dataset_id = s.dataset_id AND l.tab_code = s.tab_code AND l.area_code = s.area_code AND l.category_code = s.category_code AND l.time_code = s.time_code)),
cells AS (SELECT r.*, a.label AS area_label, c.label AS category_label, CAST(substr(time_code, 1, 4) AS INT) * 12 + CAST(substr(time_code, 7, 2) AS INT) AS m
  FROM replayed r
  JOIN (SELECT code, min(label) AS label FROM scope_codes WHERE dim_id = 'area' GROUP BY code) a ON a.code = r.area_code
  JOIN (SELECT code, min(label) AS label FROM scope_codes WHERE dim_id = 'cat01' GROUP BY code) c ON c.code = r.category_code
  WHERE tab_code = '1' AND regexp_full_match(time_code, '[0-9]{4}00(0101|0202|0303|0404|0505|0606|0707|0808|0909|1010|1111|1212)')),
monthly AS (SELECT n.dataset_id, n.area_code, n.category_code, n.time_code, n.area_label, n.category_label,
    make_date(CAST(substr(n.time_code, 1, 4) AS INT), CAST(substr(n.time_code, 7, 2) AS INT), 1) AS period, n.value AS index_value,
    100 * (CAST(n.value AS DOUBLE) / nullif(CAST(p.value AS DOUBLE), 0) - 1) AS mom_pct,
    100 * (CAST(n.value AS DOUBLE) / nullif(CAST(y.value AS DOUBLE), 0) - 1) AS yoy_pct
  FROM cells n
  LEFT JOIN cells p ON p.dataset_id = n.dataset_id AND p.area_code = n.area_code AND p.category_code = n.category_code AND p.m = n.m - 1
  LEFT JOIN cells y ON y.dataset_id = n.dataset_id AND y.area_code = n.area_code AND y.category_code = n.category_code AND y.m = n.m - 12)
SELECT *
FROM monthly
