SELECT (row_number() OVER (ORDER BY race_id, driver_id, lap, position, time, milliseconds, delivered_at))::INTEGER
           AS row_no,
       *
FROM lap_times
QUALIFY row_no <= 20
