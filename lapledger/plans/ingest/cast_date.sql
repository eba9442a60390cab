SELECT table_name, column_name, cell AS raw, as_date(cell) AS value, count(*) AS n_rows
FROM landed_cells
WHERE column_name IN ('dob', 'date', 'fp1_date', 'fp2_date', 'fp3_date', 'quali_date', 'sprint_date')
  AND cell IS NOT NULL
GROUP BY table_name, column_name, cell
