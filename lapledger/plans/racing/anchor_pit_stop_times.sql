WITH clocks AS (
    SELECT race_id, driver_id, stop, r.date, as_clock(s.stored.time) AS stop_clock, as_clock(r.time) AS start_clock
    FROM current_pit_stops s LEFT JOIN typed_races r USING (race_id)
)
SELECT race_id, driver_id, stop,
       date + if(epoch_us(start_clock) - epoch_us(stop_clock) > 12 * 3600e6, 1, 0) + stop_clock AS stopped_at,
       (epoch_us(stopped_at) - epoch_us(date + start_clock)) / 1e6 AS seconds_after_start
FROM clocks
