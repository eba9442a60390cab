SELECT file_id, feed, export_date, path, table_name, table_name IN (SELECT table_name FROM catalog) AS declared
FROM table_files
