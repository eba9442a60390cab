WITH deadlines AS (SELECT race_id, min(delivered_at) + INTERVAL 24 HOURS AS deadline FROM lap_times GROUP BY ALL),
first_deliveries AS (SELECT race_id, driver_id, lap, min(delivered_at) AS first_at FROM typed_lap_times GROUP BY ALL)
SELECT year,
       count(*) FILTER (first_at <= deadline) AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (first_at <= deadline AND delivered_at > deadline) AS rows_replaced,
       coalesce(sum(milliseconds), 0)::BIGINT AS total_ms
FROM current_lap_times
JOIN first_deliveries USING (race_id, driver_id, lap)
JOIN deadlines USING (race_id)
LEFT JOIN typed_races USING (race_id)
GROUP BY year
