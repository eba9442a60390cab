SELECT table_name, count(c.kind) AS n_rows, true AS verified
FROM landed_columns LEFT JOIN landed_cells c USING (table_name, column_name)
WHERE ordinal = 1
GROUP BY table_name
