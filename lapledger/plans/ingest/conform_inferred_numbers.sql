WITH declared_cells AS (
    SELECT h.*, cell FROM file_columns h LEFT JOIN file_cells USING (file_id, ordinal) WHERE h.kind IN ('int', 'double')
),
inferred AS (SELECT file_id, column_name, narrowest_type(cell) AS inferred_type FROM declared_cells GROUP BY 1, 2),
converted AS (
    SELECT *,
           CASE WHEN kind = 'double' THEN as_double(cell)
                WHEN inferred_type = 'double' THEN TRY_CAST(trunc(as_double(cell)) AS INTEGER)
                ELSE as_int(cell) END AS result,
           if(inferred_type = 'double', result <> as_double(cell), regexp_matches(cell, '\.\d*[1-9]')) AS had_fraction
    FROM declared_cells JOIN inferred USING (file_id, column_name)
)
SELECT table_name, column_name, inferred_type, count(DISTINCT file_id) AS n_files, count(result) AS n_values,
       count(*) FILTER (cell <> '\N' AND result IS NULL) AS n_lost,
       count(result) FILTER (kind = 'int' AND had_fraction) AS n_cut, coalesce(sum(result), 0) AS total
FROM converted
GROUP BY table_name, column_name, inferred_type
