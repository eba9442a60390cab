SELECT file_id, l.line_no, table_name, len(h.fields)::INTEGER AS expected_fields,
       len(l.fields)::INTEGER AS found_fields, l.line
FROM file_lines l JOIN file_lines h USING (file_id) JOIN table_files USING (file_id)
WHERE h.row_no = 0 AND len(l.fields) <> len(h.fields)
