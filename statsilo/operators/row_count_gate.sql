SELECT count(*) AS n_rows, CAST(20000 AS BIGINT) AS min_rows, count(*) >= 20000 AS passed
FROM stored_cells
WHERE tab_code <> 'TEST'
