WITH filled AS (
    SELECT 'lap_times' AS table_name, race_id AS race, COLUMNS(*) IS NOT NULL FROM typed_lap_times
    UNION ALL BY NAME SELECT 'pit_stops' AS table_name, race_id AS race, COLUMNS(*) IS NOT NULL FROM typed_pit_stops
    UNION ALL BY NAME SELECT 'qualifying' AS table_name, race_id AS race, COLUMNS(*) IS NOT NULL FROM typed_qualifying
    UNION ALL BY NAME SELECT 'results' AS table_name, race_id AS race, COLUMNS(*) IS NOT NULL FROM typed_results
    UNION ALL BY NAME
    SELECT 'sprint_results' AS table_name, race_id AS race, COLUMNS(*) IS NOT NULL FROM typed_sprint_results
)
SELECT table_name, year, column_name, count(*) AS n_rows, count(*) FILTER (NOT is_filled) AS null_count,
       avg(is_filled::INTEGER) AS filled_share
FROM filled UNPIVOT (is_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, race, delivered_at))))
LEFT JOIN typed_races ON race = race_id
GROUP BY table_name, year, column_name
