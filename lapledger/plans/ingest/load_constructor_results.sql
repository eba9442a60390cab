SELECT feed, as_bigint(id) AS constructor_results_id, as_bigint(race) AS race_id, as_bigint(team) AS constructor_id,
       as_double(r.points) AS points, as_string(r.status) AS status
FROM (
    SELECT feed, cells['constructorResultsId'] AS id, cells['raceId'] AS race, cells['constructorId'] AS team,
           cells['points'] AS points, cells['status'] AS status
    FROM file_rows
    WHERE age = 1 AND table_name = 'constructor_results'
) r
