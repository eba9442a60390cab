SELECT file_id, h.column_name, h.table_name, if(c.column_name IS NULL, 'extra', 'recased') AS kind, h.ordinal
FROM file_columns h
LEFT JOIN catalog c ON c.table_name = h.table_name AND ascii_lower(c.column_name) = ascii_lower(h.column_name)
WHERE h.kind IS NULL AND h.table_name IN (SELECT table_name FROM catalog)
UNION ALL
SELECT f.file_id, c.column_name, c.table_name, 'missing', NULL
FROM table_files f
JOIN catalog c USING (table_name)
ANTI JOIN file_columns h ON h.file_id = f.file_id AND ascii_lower(c.column_name) = ascii_lower(h.column_name)
UNION ALL
SELECT file_id, column_name, table_name, 'moved', h.ordinal
FROM file_columns h JOIN catalog c USING (table_name, column_name)
QUALIFY rank() OVER (PARTITION BY file_id ORDER BY h.ordinal) <> rank() OVER (PARTITION BY file_id ORDER BY c.ordinal)
