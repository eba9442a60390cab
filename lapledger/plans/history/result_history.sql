WITH deliveries AS (
    SELECT race_id, driver_id, delivered_at,
           {position: as_int(r.position), points: as_double(r.points), milliseconds: as_int(r.milliseconds),
            status_id: status_id} AS state
    FROM results r
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY race_id, driver_id, delivered_at
        ORDER BY result_id DESC, constructor_id DESC, number DESC, grid DESC, position DESC, position_text DESC,
                 position_order DESC, points DESC, laps DESC, time DESC, milliseconds DESC, fastest_lap DESC,
                 rank DESC, fastest_lap_time DESC, fastest_lap_speed DESC, status_id DESC
    ) = 1
),
changes AS (
    FROM deliveries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY race_id, driver_id ORDER BY delivered_at)
)
SELECT race_id, driver_id, (row_number() OVER entry)::INTEGER AS version, state.*,
       delivered_at AS valid_from, lead(delivered_at) OVER entry AS valid_to
FROM changes
WINDOW entry AS (PARTITION BY race_id, driver_id ORDER BY delivered_at)
