WITH durations AS (
    SELECT 'lap_times' AS table_name, race_id, driver_id, as_int(lap) AS seq, time AS raw, milliseconds AS ms
    FROM lap_times
    UNION ALL
    SELECT 'pit_stops', race_id, driver_id, as_int(stop), duration, milliseconds FROM pit_stops
)
SELECT * EXCLUDE ms, as_span(raw) AS text_ms, as_int(ms) AS stored_ms,
       CASE WHEN text_ms IS NULL AND stored_ms IS NULL THEN 'unknown'
            WHEN stored_ms IS NULL THEN 'recovered'
            WHEN text_ms IS NULL THEN 'bad_text'
            WHEN text_ms <> stored_ms THEN 'mismatch' END AS finding,
       coalesce(stored_ms, text_ms) AS best_ms
FROM durations
WHERE finding IS NOT NULL
