SELECT feed, table_name, export_date, n_rows, filled_cells
FROM file_totals
WHERE age = 1
