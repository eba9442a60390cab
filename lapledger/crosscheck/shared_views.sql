-- Every file, with the place of its export among its feed's: age 1 is the newest.
export_files AS (
    SELECT *,
           regexp_replace(content, '^\x{FEFF}', '') AS text,
           dense_rank() OVER (PARTITION BY feed ORDER BY export_date DESC) AS age,
           export_date = min(export_date) OVER (PARTITION BY feed) AS is_earliest
    FROM csv_files
),
table_files AS (
    SELECT *, path[:-5] AS table_name
    FROM export_files
    WHERE content <> '' AND ends_with(path, '.csv') AND NOT contains(path, '/') AND path[1] NOT IN ('_', '.')
),
-- The filled lines of table files. Row 0 is the header.
file_lines AS (
    SELECT file_id, line_no, line,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"|[^,]*)', 1),
               lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '\"', '"'), field), '')
           ) AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS lines FROM table_files)
    )
    WHERE stripped(line) <> ''
),
-- One row per table file and header column. The kind is null where the column is undeclared.
file_columns AS (
    SELECT named.*, catalog.kind
    FROM (
        SELECT file_id, table_name, unnest(fields) AS column_name, generate_subscripts(fields, 1)::INTEGER AS ordinal
        FROM file_lines JOIN table_files USING (file_id)
        WHERE row_no = 0
    ) named
    LEFT JOIN catalog USING (table_name, column_name)
),
file_cells AS (
    SELECT file_columns.*, row_no, fields[ordinal] AS cell
    FROM file_lines JOIN file_columns USING (file_id)
    WHERE row_no > 0
),
-- One row per data row, with its cells as a map from header name.
file_rows AS (
    SELECT file_id, feed, export_date, age, table_name, row_no, cells
    FROM (SELECT file_id, row_no, map_from_entries(list((column_name, cell))) AS cells FROM file_cells GROUP BY ALL)
    JOIN table_files USING (file_id)
),
file_totals AS (
    SELECT table_files.*, coalesce(n_rows, 0) AS n_rows, coalesce(filled_cells, 0) AS filled_cells
    FROM table_files
    LEFT JOIN (
        SELECT file_id, max(row_no) AS n_rows, count(*) FILTER (kind IS NOT NULL AND conforms(c)) AS filled_cells
        FROM file_cells c
        GROUP BY file_id
    ) USING (file_id)
)
