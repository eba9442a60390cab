SELECT * FROM typed_pit_stops
