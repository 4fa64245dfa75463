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
    WHERE dim_id = 'cat01') c),
exp AS (SELECT dataset_id, count(*) AS n
  FROM win
  GROUP BY dataset_id),
pres AS (SELECT dataset_id, area_code, category_code, count(DISTINCT time_code) AS n
  FROM stored_cells s
  WHERE tab_code = '1' AND EXISTS (SELECT 1
    FROM win w
    WHERE w.dataset_id = s.dataset_id AND w.time_code = s.time_code)
  GROUP BY ALL)
SELECT g.dataset_id, g.area_code, g.category_code, CAST(coalesce(e.n, 0) AS INTEGER) AS months_expected, CAST(coalesce(p.n, 0) AS INTEGER) AS months_present, CAST(coalesce(e.n, 0) - coalesce(p.n, 0) AS INTEGER) AS months_missing
FROM grid g
LEFT
JOIN exp e ON e.dataset_id = g.dataset_id
LEFT
JOIN pres p ON p.dataset_id = g.dataset_id AND p.area_code = g.area_code AND p.category_code = g.category_code
