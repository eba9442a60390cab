WITH numbers AS (
    SELECT table_name, column_name, if(kind = 'int', as_int(cell), as_double(cell)) AS x FROM landed_cells
)
SELECT table_name, column_name, count(x) AS n_values, count(DISTINCT x) AS n_distinct,
       count(*) FILTER (x <= 0) AS n_nonpositive, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean, stddev_samp(x) AS stddev
FROM landed_columns LEFT JOIN numbers USING (table_name, column_name)
WHERE kind IN ('int', 'double')
GROUP BY table_name, column_name
