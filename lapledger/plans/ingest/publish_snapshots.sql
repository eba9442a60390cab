WITH per_column AS (
    SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (NOT conforms(c)) AS n_null
    FROM landed_cells c
    GROUP BY ALL
)
SELECT table_name, coalesce(max(n_rows), 0) AS n_rows, count(*)::INTEGER AS n_columns,
       coalesce(sum(n_null), 0)::BIGINT AS null_cells
FROM landed_columns LEFT JOIN per_column USING (table_name, column_name)
GROUP BY table_name
