WITH weekends AS (
    SELECT race_id, driver_id, coalesce(sum(points), 0) AS weekend_points, count(*) FILTER (position = 1) AS wins
    FROM (
        SELECT race_id, driver_id, points, position FROM current_results
        UNION ALL
        SELECT race_id, driver_id, points, NULL FROM current_sprint_results
    )
    GROUP BY ALL
)
SELECT race_id, driver_id, year, weekend_points,
       sum(weekend_points) OVER season AS season_points, (sum(wins) OVER season)::BIGINT AS season_wins
FROM weekends JOIN typed_races USING (race_id)
WHERE year IS NOT NULL AND date IS NOT NULL
WINDOW season AS (PARTITION BY driver_id, year ORDER BY date, race_id)
