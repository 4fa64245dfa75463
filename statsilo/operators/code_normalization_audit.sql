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
SELECT c.dim_id, c.code, s.code AS scope_code, c.n_rows
FROM codes c
JOIN sc s ON s.dim_id = c.dim_id AND s.code = upper(regexp_replace(c.code, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1
  FROM sc x
  WHERE x.dim_id = c.dim_id AND x.code = c.code)
