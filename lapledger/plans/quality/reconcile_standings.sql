WITH typed AS (
    SELECT file_id, row_no, feed, export_date, table_name, as_bigint(id) AS row_id, as_bigint(race) AS race_id,
           as_bigint(driver) AS driver_id, as_bigint(team) AS team_id, as_int(season) AS year, as_int(turn) AS round,
           if(table_name = 'sprint_results', as_int(scored), as_double(scored)) AS points, as_int(won) AS wins,
           if(map_contains(cells, 'position'), coalesce(as_int(place) = 1, false), NULL) AS is_win
    FROM (
        SELECT *, cells[if(table_name = 'races', 'raceId', 'resultId')] AS id, cells['raceId'] AS race,
               cells['driverId'] AS driver, cells['constructorId'] AS team, cells['year'] AS season,
               cells['round'] AS turn, cells['points'] AS scored, cells['wins'] AS won, cells['position'] AS place
        FROM file_rows
        WHERE table_name IN ('races', 'results', 'sprint_results', 'driver_standings', 'constructor_standings')
    )
),
counted AS (FROM typed QUALIFY row_id IS NULL OR row_no = max(row_no) OVER (PARTITION BY file_id, row_id)),
calendar AS (SELECT feed, export_date, race_id, year, round FROM counted WHERE table_name = 'races'),
stated AS (
    FROM (SELECT * EXCLUDE (year, round) FROM typed WHERE table_name LIKE '%standings')
    LEFT JOIN calendar USING (feed, export_date, race_id)
),
finishes AS (
    FROM (SELECT * EXCLUDE (year, round), table_name = 'results' AS is_race FROM counted WHERE table_name LIKE '%results')
    LEFT JOIN calendar USING (feed, export_date, race_id)
),
gathered AS (
    SELECT s.file_id, s.row_no, bool_or(f.year IS NULL OR f.round IS NULL) AS undated,
           list(f.points) FILTER (f.year = s.year AND f.round <= s.round AND is_race) AS of_races,
           list(f.points) FILTER (f.year = s.year AND f.round <= s.round AND NOT is_race) AS of_sprints,
           list(f.is_win::INTEGER) FILTER (f.year = s.year AND f.round <= s.round AND is_race) AS victories
    FROM stated s JOIN finishes f USING (feed, export_date)
    WHERE if(s.table_name = 'driver_standings', s.driver_id = f.driver_id, s.team_id = f.team_id)
    GROUP BY s.file_id, s.row_no
),
totals AS (
    SELECT file_id, row_no,
           if(list_count(of_races) < len(of_races), NULL, list_sum(of_races)) AS race_points,
           if(list_count(of_sprints) < len(of_sprints), NULL, coalesce(list_sum(of_sprints), 0))::BIGINT AS sprint_points,
           if(list_count(victories) < len(victories), NULL, list_sum(victories))::BIGINT AS race_wins
    FROM gathered
    WHERE NOT undated AND len(of_races) > 0
)
SELECT file_id, row_no, feed, export_date, table_name, race_id,
       if(table_name = 'driver_standings', driver_id, team_id) AS entrant_id,
       points, wins, race_points, sprint_points, race_wins,
       CASE WHEN abs(points - race_points) > 0.001 AND abs(points - race_points - sprint_points) > 0.001
                THEN 'points_differ'
            WHEN wins <> race_wins THEN 'wins_differ'
            WHEN abs(points - race_points - sprint_points) > 0.001 THEN 'sprints_omitted'
            WHEN points + wins + race_points + sprint_points + race_wins IS NULL THEN 'unchecked'
            ELSE 'agrees' END AS finding
FROM stated LEFT JOIN totals USING (file_id, row_no)
