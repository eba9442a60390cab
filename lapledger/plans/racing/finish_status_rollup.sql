WITH entries AS (
    SELECT year, status, position
    FROM current_results LEFT JOIN typed_races USING (race_id) LEFT JOIN typed_finish_status USING (status_id)
)
SELECT 'status' AS level, year, status, count(*) AS n_entries, count(*) - count(position) AS n_unplaced,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM entries GROUP BY year, status
UNION ALL
SELECT 'year', year, NULL, count(*), count(*) - count(position), count(*) / sum(count(*)) OVER ()
FROM entries GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(*) - count(position), 1
FROM entries HAVING count(*) > 0
