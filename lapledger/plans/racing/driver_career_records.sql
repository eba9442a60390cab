WITH totals AS (
    SELECT driver_id, count(*) AS n_entries, count(*) FILTER (position = 1) AS wins,
           count(*) FILTER (position BETWEEN 1 AND 3) AS podiums, coalesce(sum(points), 0) AS points
    FROM current_results
    GROUP BY driver_id
),
dated AS (
    SELECT driver_id, date, position, points, row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id) AS n
    FROM current_results JOIN typed_races USING (race_id)
    WHERE date IS NOT NULL
),
streaks AS (
    SELECT driver_id, count(*) AS length
    FROM (SELECT driver_id, n - row_number() OVER (PARTITION BY driver_id ORDER BY n) AS run FROM dated WHERE points > 0)
    GROUP BY driver_id, run
)
SELECT *,
       (SELECT count(*) FROM current_qualifying WHERE driver_id = t.driver_id AND position = 1) AS poles,
       rank() OVER (ORDER BY wins DESC, podiums DESC) AS all_time_rank,
       (SELECT min(date) FROM dated WHERE driver_id = t.driver_id) AS first_date,
       (SELECT max(date) FROM dated WHERE driver_id = t.driver_id) AS last_date,
       (SELECT min(n) FROM dated WHERE driver_id = t.driver_id AND position = 1) AS entries_to_first_win,
       (SELECT coalesce(max(length), 0) FROM streaks WHERE driver_id = t.driver_id) AS longest_points_streak
FROM totals t
