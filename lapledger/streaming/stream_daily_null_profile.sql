WITH cells AS (
    SELECT delivered_at::DATE AS delivery_date,
           unnest(['race_id', 'driver_id', 'lap', 'position', 'time', 'milliseconds']) AS column_name,
           unnest(['bigint', 'bigint', 'int', 'int', 'timestamp', 'int']) AS kind,
           unnest([race_id::VARCHAR, driver_id::VARCHAR, lap, position, time, milliseconds]) AS cell
    FROM lap_times
)
SELECT delivery_date, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '\N') AS n_marker, count(*) FILTER (cell <> '\N' AND NOT conforms(c)) AS n_failed
FROM cells c
GROUP BY ALL
