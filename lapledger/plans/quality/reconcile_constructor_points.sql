WITH counted AS (
    SELECT table_name, feed, as_bigint(race) AS race_id, as_bigint(team) AS constructor_id, as_double(cell) AS points
    FROM (
        SELECT *, cells['raceId'] AS race, cells['constructorId'] AS team, cells['points'] AS cell,
               cells[if(table_name = 'results', 'resultId', 'constructorResultsId')] AS id
        FROM file_rows
        WHERE age = 1 AND table_name IN ('results', 'constructor_results')
    )
    QUALIFY as_bigint(id) IS NULL OR row_no = max(row_no) OVER (PARTITION BY file_id, as_bigint(id))
),
totals AS (
    SELECT table_name, feed, race_id, constructor_id, if(bool_and(points IS NOT NULL), sum(points), NULL) AS points
    FROM counted
    WHERE race_id IS NOT NULL AND constructor_id IS NOT NULL
    GROUP BY table_name, feed, race_id, constructor_id
)
SELECT feed, race_id, constructor_id, stated.points AS stated_points, summed.points AS summed_points,
       CASE WHEN n_files < 2 THEN 'not_comparable'
            WHEN stated.table_name IS NULL THEN 'not_stated'
            WHEN summed.table_name IS NULL THEN 'no_results'
            WHEN stated_points + summed_points IS NULL THEN 'not_comparable'
            WHEN abs(stated_points - summed_points) > 1e-6 THEN 'points' END AS finding
FROM (FROM totals WHERE table_name = 'constructor_results') stated
FULL JOIN (FROM totals WHERE table_name = 'results') summed USING (feed, race_id, constructor_id)
JOIN (SELECT feed, count(DISTINCT table_name) AS n_files FROM totals GROUP BY feed) USING (feed)
WHERE finding IS NOT NULL
