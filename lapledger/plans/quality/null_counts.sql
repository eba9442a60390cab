SELECT table_name, column_name, count(*) AS null_count
FROM landed_cells
WHERE as_string(cell) IS NULL
GROUP BY ALL
