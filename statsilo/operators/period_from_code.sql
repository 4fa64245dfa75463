SELECT time_code, make_date(CAST(substr(time_code, 1, 4) AS INTEGER), CAST(substr(time_code, 7, 2) AS INTEGER), 1) AS period
FROM (SELECT DISTINCT time_code
  FROM stored_cells)
