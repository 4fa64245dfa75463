SELECT dataset_id, area_code, time_code, make_date(CAST(substr(time_code, 1, 4) AS INT), CAST(substr(time_code, 7, 2) AS INT), 1) AS period,
  max(value) FILTER (category_code = '0003') AS c0003, max(value) FILTER (category_code = '0041') AS c0041,
  max(value) FILTER (category_code = '0052') AS c0052, max(value) FILTER (category_code = '0063') AS c0063,
  max(value) FILTER (category_code = '0079') AS c0079, max(value) FILTER (category_code = '0101') AS c0101,
  max(value) FILTER (category_code = '0114') AS c0114, max(value) FILTER (category_code = '0120') AS c0120,
  max(value) FILTER (category_code = '0127') AS c0127, max(value) FILTER (category_code = '0149') AS c0149
FROM stored_cells
WHERE tab_code = '1' AND category_code IN ('0003', '0041', '0052', '0063', '0079', '0101', '0114', '0120', '0127', '0149')
GROUP BY dataset_id, area_code, time_code
