WITH owners(column_name, parent_table) AS (
    VALUES ('race_id', 'races'), ('driver_id', 'drivers'), ('constructor_id', 'constructors'),
           ('status_id', 'finish_status'), ('circuit_id', 'circuits')
),
ids AS (
    SELECT table_name, column_name, cell, bool_or(table_name = parent_table) OVER same_id AS is_known
    FROM landed_cells JOIN owners USING (column_name)
    WINDOW same_id AS (PARTITION BY column_name, cell)
)
SELECT table_name, column_name, parent_table,
       count(is_known) AS n_rows,
       count(is_known) - count(cell) AS n_null,
       count(cell) FILTER (NOT is_known) AS n_orphans,
       count(DISTINCT cell) FILTER (NOT is_known) AS n_orphan_ids
FROM landed_columns JOIN owners USING (column_name) LEFT JOIN ids USING (table_name, column_name)
WHERE table_name <> parent_table
GROUP BY ALL
