SELECT e.race_id, e.driver_id, r.year, r.name AS race_name, c.name AS circuit_name,
       if(coalesce(forename, surname) IS NULL, NULL, concat_ws(' ', forename, surname)) AS driver_name,
       (year(r.date) - year(dob) - (strftime(r.date, '%m%d') < strftime(dob, '%m%d'))::INTEGER)::INTEGER AS driver_age,
       t.name AS constructor_name, q.position AS qualifying_position, e.grid, e.position, e.points, f.status,
       (SELECT count(*) FROM current_pit_stops s WHERE s.race_id = e.race_id AND s.driver_id = e.driver_id) AS n_stops
FROM current_results e
LEFT JOIN typed_races r ON r.race_id = e.race_id
LEFT JOIN typed_circuits c ON c.circuit_id = r.circuit_id
LEFT JOIN typed_drivers d ON d.driver_id = e.driver_id
LEFT JOIN typed_constructors t ON t.constructor_id = e.constructor_id
LEFT JOIN typed_finish_status f ON f.status_id = e.status_id
LEFT JOIN current_qualifying q ON q.race_id = e.race_id AND q.driver_id = e.driver_id
