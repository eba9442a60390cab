WITH driven AS (
    SELECT race_id, driver_id, count(*) AS n, if(bool_or(milliseconds IS NULL), NULL, sum(milliseconds)) AS total
    FROM current_lap_times
    GROUP BY ALL
)
SELECT race_id, driver_id,
       CASE WHEN result_id IS NULL THEN 'no_result'
            WHEN laps <> coalesce(n, 0) THEN 'lap_count'
            WHEN milliseconds <> total THEN 'total_time' END AS finding,
       laps AS result_laps, coalesce(n, 0) AS lap_rows, milliseconds AS result_ms, total::BIGINT AS lap_ms
FROM driven FULL JOIN current_results USING (race_id, driver_id)
WHERE finding IS NOT NULL
