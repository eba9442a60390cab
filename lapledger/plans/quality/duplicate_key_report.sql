WITH deliveries AS (
    SELECT 'lap_times' AS table_name, race_id, driver_id, as_int(lap) AS seq, delivered_at,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE delivered_at))) AS version
    FROM lap_times
    UNION ALL
    SELECT 'pit_stops', race_id, driver_id, as_int(stop), delivered_at,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE delivered_at)))
    FROM pit_stops
    UNION ALL
    SELECT 'qualifying', race_id, driver_id, 0, delivered_at,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE delivered_at)))
    FROM qualifying
    UNION ALL
    SELECT 'results', race_id, driver_id, 0, delivered_at,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE delivered_at)))
    FROM results
    UNION ALL
    SELECT 'sprint_results', race_id, driver_id, 0, delivered_at,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE delivered_at)))
    FROM sprint_results
)
SELECT table_name, race_id, driver_id, seq, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM deliveries
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND seq IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
