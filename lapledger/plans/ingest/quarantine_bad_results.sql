WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM results),
cells AS (
    SELECT row_id, ordinal, column_name, kind, cell
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM numbered)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    JOIN landed_columns USING (column_name)
    WHERE table_name = 'results'
),
faults AS (
    SELECT row_id,
           string_agg(column_name, ',' ORDER BY ordinal) AS bad_columns,
           first(cell ORDER BY ordinal) AS first_bad_text
    FROM cells c
    WHERE if(cell IS NULL, column_name IN ('race_id', 'driver_id'), cell <> '\N' AND NOT conforms(c))
    GROUP BY row_id
)
SELECT result_id, race_id, driver_id, delivered_at, bad_columns, first_bad_text
FROM numbered JOIN faults USING (row_id)
