WITH fates AS (
    SELECT table_name, column_name, cell,
           CASE WHEN cell IS NULL THEN 'null' WHEN cell = '\N' THEN 'marker'
                WHEN conforms(c) THEN 'converted' ELSE 'failed' END AS fate
    FROM landed_cells c
)
SELECT table_name, column_name,
       count(*) FILTER (fate = 'null') AS n_null,
       count(*) FILTER (fate = 'marker') AS n_marker,
       count(*) FILTER (fate = 'failed') AS n_failed,
       count(*) FILTER (fate = 'converted') AS n_converted,
       count(*) FILTER (fate = 'converted' AND kind = 'int' AND regexp_matches(split_part(cell, '.', 2), '[1-9]'))
           AS n_truncated,
       min(cell) FILTER (fate = 'failed') AS failed_example
FROM landed_columns LEFT JOIN fates USING (table_name, column_name)
WHERE kind IN ('int', 'double', 'date', 'timestamp')
GROUP BY table_name, column_name
