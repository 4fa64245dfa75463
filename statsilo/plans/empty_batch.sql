SELECT CAST(0 AS BIGINT) AS rows_written, count(*) AS stored_rows
FROM stored_cells
