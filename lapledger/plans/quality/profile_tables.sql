WITH nulls AS (
    SELECT table_name, column_name,
           count(*) FILTER (cell IS NULL) AS raw_nulls, count(*) FILTER (NOT conforms(c)) AS typed_nulls
    FROM landed_cells c
    GROUP BY ALL
)
SELECT unnest(['raw', 'conformed']) AS stage, table_name, column_name, ordinal,
       unnest([if(kind = 'bigint', kind, 'string'), kind]) AS dtype,
       true AS nullable,
       unnest([coalesce(raw_nulls, 0), coalesce(typed_nulls, 0)]) AS null_count
FROM landed_columns LEFT JOIN nulls USING (table_name, column_name)
