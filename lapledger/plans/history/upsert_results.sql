SELECT race_id, driver_id, result_id, constructor_id, position, position_text, points, laps, milliseconds,
       status_id, delivered_at
FROM current_results
