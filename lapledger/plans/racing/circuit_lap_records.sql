WITH best_laps AS (
    SELECT circuit_id, race_id, date AS race_date, driver_id, lap, milliseconds AS record_ms
    FROM current_lap_times JOIN typed_races USING (race_id)
    WHERE milliseconds > 0 AND circuit_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY milliseconds, lap, driver_id) = 1
)
SELECT *, lag(record_ms) OVER circuit - record_ms AS improved_ms,
       (lead(race_date) OVER circuit - race_date)::INTEGER AS days_held
FROM best_laps b
WHERE NOT EXISTS (
    FROM best_laps e
    WHERE e.circuit_id = b.circuit_id AND (e.race_date, e.race_id) < (b.race_date, b.race_id)
      AND e.record_ms <= b.record_ms
)
WINDOW circuit AS (PARTITION BY circuit_id ORDER BY race_date, race_id)
