SELECT year, constructor_id, count(*) AS n_entries, coalesce(sum(points), 0) AS points,
       count(*) FILTER (position = 1) AS wins
FROM current_results JOIN typed_races USING (race_id)
WHERE year IS NOT NULL AND constructor_id IS NOT NULL
GROUP BY ALL
