SELECT *
FROM stored_cells
WHERE tab_code <> 'TEST'
