WITH RECURSIVE clues AS (
    SELECT driver_id, dob, nullif(ascii_lower(u), '') AS url, nullif(ascii_lower(f), '') AS forename,
           nullif(ascii_lower(s), '') AS surname
    FROM (SELECT driver_id, dob, stripped(url) AS u, stripped(forename) AS f, stripped(surname) AS s FROM typed_drivers)
),
matches AS (
    SELECT a.driver_id, b.driver_id AS other FROM clues a JOIN clues b USING (url)
    UNION
    SELECT a.driver_id, b.driver_id FROM clues a JOIN clues b USING (forename, surname, dob)
),
reached(driver_id, other) AS (
    SELECT driver_id, driver_id FROM clues
    UNION
    SELECT reached.driver_id, matches.other FROM reached JOIN matches ON matches.driver_id = reached.other
)
SELECT driver_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY driver_id
