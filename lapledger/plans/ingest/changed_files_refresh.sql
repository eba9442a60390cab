SELECT feed, table_name,
       CASE WHEN earlier.content IS NULL THEN 'added'
            WHEN newest.content IS NULL THEN 'removed'
            WHEN newest.content = earlier.content THEN 'kept'
            ELSE 'replaced' END AS action,
       coalesce(newest.n_rows, 0) AS n_rows,
       coalesce(newest.filled_cells, 0) AS filled_cells
FROM (FROM file_totals WHERE age = 1) newest
FULL JOIN (FROM file_totals WHERE age = 2) earlier USING (feed, table_name)
