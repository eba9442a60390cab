SELECT table_name, feed,
       if(table_name = 'seasons', as_int(l.code), as_bigint(l.code)) AS code,
       as_string(l.label) AS label
FROM (
    SELECT table_name, feed,
           cells[if(table_name = 'seasons', 'year', 'statusId')] AS code,
           cells[if(table_name = 'seasons', 'url', 'status')] AS label
    FROM file_rows
    WHERE age = 1 AND table_name IN ('seasons', 'status')
) l
