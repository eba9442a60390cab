SELECT file_id, row_no,
       max(as_bigint(cell)) FILTER (column_name = 'raceId') AS race_id,
       max(as_bigint(cell)) FILTER (column_name = 'driverId') AS driver_id,
       max(as_int(cell)) FILTER (column_name = 'stop') AS stop,
       max(as_int(cell)) FILTER (column_name = 'lap') AS lap,
       max(as_timestamp(cell)) FILTER (column_name = 'time') AS time,
       max(as_double(cell)) FILTER (column_name = 'duration') AS duration,
       max(as_int(cell)) FILTER (column_name = 'milliseconds') AS milliseconds,
       string_agg(column_name || '=' || as_string(cell), ';' ORDER BY ordinal) FILTER (kind IS NULL) AS extras
FROM file_cells
WHERE table_name = 'pit_stops'
GROUP BY file_id, row_no
