WITH codes AS (SELECT dim_id, code, count(*) AS n_rows
  FROM (SELECT 'tab' AS dim_id, tab_code AS code
    FROM load_batches
    UNION ALL
    SELECT 'cat01', category_code
    FROM load_batches
    UNION ALL
    SELECT 'area', area_code
    FROM load_batches)
  WHERE code IS NOT NULL
  GROUP BY dim_id, code),
sc AS (SELECT DISTINCT dim_id, code
  FROM scope_codes
  WHERE dim_id IN ('tab', 'cat01', 'area'))
SELECT coalesce(c.dim_id, s.dim_id) AS dim_id, coalesce(c.code, s.code) AS code, s.code IS NOT NULL AS in_scope, coalesce(c.n_rows, 0) AS n_rows
FROM codes c
FULL
JOIN sc s ON c.dim_id = s.dim_id AND c.code = s.code
