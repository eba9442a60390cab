WITH contested AS (
    SELECT l.race_id, l.driver_id, l.lap, earlier.position AS was, l.position AS now
    FROM current_lap_times l
    JOIN current_lap_times earlier
      ON earlier.race_id = l.race_id AND earlier.driver_id = l.driver_id AND earlier.lap::BIGINT + 1 = l.lap
    ANTI JOIN current_pit_stops s ON s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap
    WHERE l.lap >= 2 AND l.position > 0 AND earlier.position > 0
)
SELECT race_id, car.driver_id, count(DISTINCT lap) AS laps_contested,
       count(*) FILTER (car.was > rival.was AND car.now < rival.now) AS passes_made,
       count(*) FILTER (car.was < rival.was AND car.now > rival.now) AS passes_suffered
FROM contested car JOIN contested rival USING (race_id, lap)
GROUP BY race_id, car.driver_id
