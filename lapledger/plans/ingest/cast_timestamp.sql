SELECT table_name, column_name, cell AS raw,
       coalesce(DATE '2024-01-01' + as_clock(cell), as_timestamp(cell)) AS value,
       count(*) AS n_rows
FROM landed_cells
WHERE kind = 'timestamp' AND cell IS NOT NULL
GROUP BY table_name, column_name, cell
