SELECT result_id, race_id, driver_id, position AS raw_position, status_id, delivered_at
FROM results r
WHERE as_int(r.position) IS NULL
