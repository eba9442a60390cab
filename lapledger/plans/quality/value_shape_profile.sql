SELECT table_name, column_name,
       if(cell = '\N', cell, regexp_replace(regexp_replace(cell, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g')) AS shape,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share,
       min(cell) AS example,
       max(length(cell))::INTEGER AS max_length
FROM landed_cells
WHERE table_name IN ('lap_times', 'pit_stops', 'qualifying', 'results', 'sprint_results')
  AND kind <> 'bigint' AND cell IS NOT NULL
GROUP BY table_name, column_name, shape
