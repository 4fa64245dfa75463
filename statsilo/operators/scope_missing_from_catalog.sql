WITH sc AS (SELECT DISTINCT dim_id, code, label
  FROM scope_codes
  WHERE dim_id IN ('tab', 'cat01', 'area')),
ds AS (SELECT DISTINCT dataset_id
  FROM dim_members),
listed AS (SELECT DISTINCT dataset_id, dim_id, code
  FROM dim_members)
SELECT ds.dataset_id, sc.dim_id, sc.code, sc.label
FROM ds, sc
WHERE NOT EXISTS (SELECT 1
  FROM listed l
  WHERE l.dataset_id = ds.dataset_id AND l.dim_id = sc.dim_id AND l.code = sc.code)
