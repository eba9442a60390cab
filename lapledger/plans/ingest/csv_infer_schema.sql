SELECT table_name, column_name,
       count(DISTINCT file_id) AS n_files,
       narrowest_type(cell) AS inferred_type,
       narrowest_type(unmarked) AS type_without_marker,
       kind AS declared_type
FROM (
    SELECT h.*, cell, as_string(cell) AS unmarked
    FROM file_columns h LEFT JOIN file_cells USING (file_id, ordinal)
)
GROUP BY table_name, column_name, kind
