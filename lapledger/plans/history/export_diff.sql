WITH steps AS (
    SELECT feed, export_date, file_id, lag(export_date) OVER w AS previous_date, lag(file_id) OVER w AS previous_file
    FROM table_files
    WHERE table_name = 'results'
    WINDOW w AS (PARTITION BY feed ORDER BY export_date)
    QUALIFY previous_file IS NOT NULL
),
last_rows AS (
    SELECT file_id, as_bigint(id) AS result_id, arg_max(cells, row_no) AS cells, table_name
    FROM (SELECT *, cells['resultId'] AS id FROM file_rows WHERE table_name = 'results')
    WHERE result_id IS NOT NULL
    GROUP BY ALL
),
typed AS (
    SELECT file_id, result_id, ordinal, column_name,
           CASE kind WHEN 'int' THEN as_int(cell)::VARCHAR WHEN 'bigint' THEN as_bigint(cell)::VARCHAR
                     WHEN 'double' THEN if(as_double(cell) = 0, 0, as_double(cell))::VARCHAR
                     ELSE as_string(cell) END AS value
    FROM (SELECT *, cells[column_name] AS cell FROM last_rows JOIN catalog USING (table_name))
),
later AS (FROM steps JOIN typed USING (file_id)),
earlier AS (SELECT feed, export_date, previous_date, typed.* FROM steps JOIN typed ON typed.file_id = previous_file)
SELECT feed, export_date, result_id, previous_date,
       CASE WHEN earlier.file_id IS NULL THEN 'added' WHEN later.file_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       string_agg(column_name, ',' ORDER BY ordinal) FILTER (earlier.file_id <> later.file_id) AS changed_columns
FROM later FULL JOIN earlier USING (feed, export_date, previous_date, result_id, ordinal, column_name)
WHERE change <> 'changed' OR later.value IS DISTINCT FROM earlier.value
GROUP BY ALL
