SELECT file_id, row_no, ordinal, column_name, cell AS value FROM file_cells
