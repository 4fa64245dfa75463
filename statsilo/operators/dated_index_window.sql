WITH win AS (SELECT dataset_id, time_code
  FROM (SELECT dataset_id, code AS time_code, row_number() OVER (PARTITION BY dataset_id ORDER BY code DESC) AS rk
    FROM (SELECT DISTINCT dataset_id, code
      FROM dim_members
      WHERE dim_id = 'time' AND contains(name, '月')))
  WHERE rk <= 60)
SELECT dataset_id, area_code, category_code, time_code, make_date(CAST(substr(time_code, 1, 4) AS INTEGER), CAST(substr(time_code, 7, 2) AS INTEGER), 1) AS period, value AS index_value, value_raw
FROM stored_cells s
WHERE tab_code = '1' AND EXISTS (SELECT 1
  FROM win w
  WHERE w.dataset_id = s.dataset_id AND w.time_code = s.time_code)
