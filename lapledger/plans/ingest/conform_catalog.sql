WITH cells AS (
    SELECT h.table_name, h.column_name, c.cell,
           CASE WHEN h.table_name NOT IN ('drivers', 'pit_stops') THEN h.kind END AS kind
    FROM file_columns h
    JOIN table_files USING (file_id)
    LEFT JOIN file_cells c USING (file_id, ordinal)
    WHERE age = 1
)
SELECT table_name, column_name,
       kind IS NOT NULL AS declared,
       coalesce(kind, narrowest_type(cell)) AS dtype,
       count(*) FILTER (conforms(c)) AS n_filled
FROM cells c
GROUP BY table_name, column_name, kind
