SELECT table_name, column_name, cell AS raw, as_int(cell) AS value, count(*) AS n_rows
FROM landed_cells
WHERE table_name IN ('results', 'sprint_results') AND kind = 'int' AND cell IS NOT NULL
GROUP BY table_name, column_name, cell
