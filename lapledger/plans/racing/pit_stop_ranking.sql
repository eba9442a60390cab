SELECT year, constructor_id, count(*) AS n_stops, min(s.milliseconds) AS best_ms,
       median(s.milliseconds::DOUBLE) AS median_ms,
       (rank() OVER (PARTITION BY year ORDER BY median_ms))::INTEGER AS season_rank
FROM current_pit_stops s JOIN current_results USING (race_id, driver_id) JOIN typed_races USING (race_id)
WHERE s.milliseconds > 0 AND year IS NOT NULL AND constructor_id IS NOT NULL
GROUP BY year, constructor_id
