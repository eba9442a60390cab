SELECT table_name, column_name, cell AS raw, as_double(cell) AS value, count(*) AS n_rows
FROM landed_cells
WHERE kind = 'double' AND cell IS NOT NULL
GROUP BY table_name, column_name, cell
