WITH win AS (SELECT dataset_id, time_code
  FROM (SELECT dataset_id, code AS time_code, row_number() OVER (PARTITION BY dataset_id ORDER BY code DESC) AS rk
    FROM (SELECT DISTINCT dataset_id, code
      FROM dim_members
      WHERE dim_id = 'time' AND contains(name, '月')))
  WHERE rk <= 60),
ds AS (SELECT DISTINCT dataset_id
  FROM stored_cells
  WHERE dataset_id IN (SELECT dataset_id
    FROM dim_members)),
grid AS (SELECT ds.dataset_id, a.code AS area_code, c.code AS category_code
  FROM ds, (SELECT DISTINCT code
    FROM scope_codes
    WHERE dim_id = 'area') a, (SELECT DISTINCT code
    FROM scope_codes
    WHERE dim_id = 'cat01') c)
SELECT g.dataset_id, g.area_code, g.category_code, w.time_code
FROM grid g
JOIN win w ON w.dataset_id = g.dataset_id
WHERE NOT EXISTS (SELECT 1
  FROM stored_cells s
  WHERE s.tab_code = '1' AND s.dataset_id = g.dataset_id AND s.area_code = g.area_code AND s.category_code = g.category_code AND s.time_code = w.time_code)
