-- A token is a field with the separator that ends it.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(text || chr(10), '("(?:[^"]|"")*"|[^,\r\n]*)[,\r\n]') AS found
        FROM export_files
        WHERE path = 'notes/bulletins.csv'
    )
),
records AS (
    SELECT file_id, record,
           list(nullif(if(token[1] = '"', replace(token[2:-3], '""', '"'), token[:-2]), '') ORDER BY place) AS fields
    FROM (
        SELECT *, count(*) FILTER (NOT ends_with(token, ',')) OVER earlier AS record
        FROM tokens
        WINDOW earlier AS (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY file_id, record
    HAVING bool_or(stripped(token) <> '')
)
SELECT file_id,
       fields[list_position(header, 'bulletinId')] AS bulletin_id,
       fields[list_position(header, 'raceId')] AS race_id,
       fields[list_position(header, 'issued')] AS issued,
       fields[list_position(header, 'body')] AS body
FROM records
JOIN (SELECT file_id, min(record) AS header_record, arg_min(fields, record) AS header FROM records GROUP BY ALL)
    USING (file_id)
WHERE record > header_record
