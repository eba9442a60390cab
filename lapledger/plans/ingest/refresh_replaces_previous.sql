SELECT table_name,
       (sum(n_rows) FILTER (is_earliest))::BIGINT AS rows_first,
       coalesce(sum(n_rows) FILTER (age = 1), rows_first)::BIGINT AS rows_second,
       coalesce(sum(filled_cells) FILTER (age = 1), sum(filled_cells) FILTER (is_earliest))::BIGINT AS filled_cells
FROM file_totals
WHERE is_earliest OR age = 1
GROUP BY table_name
