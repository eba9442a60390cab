SELECT * FROM typed_lap_times
