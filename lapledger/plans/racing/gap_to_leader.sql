WITH traces AS (
    SELECT race_id, driver_id, lap, (sum(milliseconds) OVER so_far)::BIGINT AS elapsed_ms
    FROM current_lap_times
    WHERE lap >= 1
    WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
    QUALIFY count(*) FILTER (milliseconds > 0) OVER so_far = lap
)
SELECT *,
       elapsed_ms - first(elapsed_ms) OVER field AS leader_gap_ms,
       elapsed_ms - lag(elapsed_ms) OVER field AS ahead_gap_ms
FROM traces
WINDOW field AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)
