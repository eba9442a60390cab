WITH laps AS (
    SELECT race_id, driver_id, l.lap, l.milliseconds,
           1 + count(DISTINCT s.lap) FILTER (s.lap < l.lap) AS stint,
           l.milliseconds > 0 AND l.lap <> 1 AND count(*) FILTER (s.lap = l.lap) = 0 AS is_clean
    FROM current_lap_times l LEFT JOIN current_pit_stops s USING (race_id, driver_id)
    GROUP BY race_id, driver_id, l.lap, l.milliseconds
)
SELECT race_id, driver_id, stint::INTEGER AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS n_laps,
       median(milliseconds::DOUBLE) FILTER (is_clean) AS median_ms,
       CASE WHEN count(*) FILTER (is_clean) > 1 THEN regr_slope(milliseconds, lap) FILTER (is_clean) END AS ms_per_lap
FROM laps
GROUP BY race_id, driver_id, stint
