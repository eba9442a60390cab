SELECT DISTINCT * EXCLUDE delivered_at FROM typed_lap_times
