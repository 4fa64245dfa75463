WITH m AS (SELECT DISTINCT dataset_id, CAST(substr(code, 1, 4) AS INTEGER) * 12 + CAST(substr(code, 7, 2) AS INTEGER) - 1 AS mi
  FROM dim_members
  WHERE dim_id = 'time' AND (regexp_full_match(code, '[0-9]{4}00(0[1-9]|1[0-2])[0-9]{2}') AND substr(code, 7, 2) = substr(code, 9, 2))),
span AS (SELECT dataset_id, min(mi) AS lo, max(mi) AS hi
  FROM m
  GROUP BY dataset_id),
every AS (SELECT dataset_id, unnest(range(lo, hi + 1)) AS mi
  FROM span)
SELECT dataset_id, lpad(CAST(mi // 12 AS VARCHAR), 4, '0') || '00' || lpad(CAST(mi % 12 + 1 AS VARCHAR), 2, '0') || lpad(CAST(mi % 12 + 1 AS VARCHAR), 2, '0') AS time_code
FROM every e
WHERE NOT EXISTS (SELECT 1
  FROM m
  WHERE m.dataset_id = e.dataset_id AND m.mi = e.mi)
