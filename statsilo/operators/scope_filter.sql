SELECT *
FROM load_batches
WHERE tab_code IN (SELECT code
  FROM scope_codes
  WHERE dim_id = 'tab') AND category_code IN (SELECT code
  FROM scope_codes
  WHERE dim_id = 'cat01') AND area_code IN (SELECT code
  FROM scope_codes
  WHERE dim_id = 'area')
