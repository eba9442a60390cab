SELECT DISTINCT race_id, driver_id, lap, stop, s.milliseconds AS stop_ms, l.milliseconds AS lap_ms,
       l.milliseconds::BIGINT - s.milliseconds AS driving_ms
FROM typed_pit_stops s JOIN typed_lap_times l USING (race_id, driver_id, lap)
WHERE s.delivered_at BETWEEN l.delivered_at - INTERVAL 7 DAYS AND l.delivered_at + INTERVAL 7 DAYS
