WITH per_column AS (
    SELECT table_name, column_name, count(*) AS n, count(as_string(cell)) FILTER (NOT conforms(c)) AS n_lost
    FROM landed_cells c
    GROUP BY ALL
)
SELECT table_name,
       CASE WHEN n_lost > 0 THEN column_name END AS worst_column,
       coalesce(n_lost, 0) AS lost_cells,
       coalesce(n, 0) AS n_rows,
       lost_cells * 20 <= n_rows AS published,
       CASE WHEN published THEN n_rows END AS published_rows
FROM landed_columns LEFT JOIN per_column USING (table_name, column_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY n_lost DESC, ordinal) = 1
