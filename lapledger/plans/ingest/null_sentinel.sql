SELECT * REPLACE (
    as_string(r.number) AS number, as_string(r.grid) AS grid, as_string(r.position) AS position,
    as_string(r.position_text) AS position_text, as_string(r.position_order) AS position_order,
    as_string(r.points) AS points, as_string(r.laps) AS laps, as_string(r.time) AS time,
    as_string(r.milliseconds) AS milliseconds, as_string(r.fastest_lap) AS fastest_lap, as_string(r.rank) AS rank,
    as_string(r.fastest_lap_time) AS fastest_lap_time, as_string(r.fastest_lap_speed) AS fastest_lap_speed
)
FROM results r
