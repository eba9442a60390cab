WITH entries AS (
    SELECT race_id, constructor_id, driver_id, position, as_span(q1) AS ms1, as_span(q2) AS ms2, as_span(q3) AS ms3
    FROM current_qualifying
    WHERE position IS NOT NULL
)
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS n_duels,
       count(*) FILTER (a.position < b.position) AS a_ahead,
       count(*) FILTER (b.position < a.position) AS b_ahead,
       avg(coalesce(a.ms3 - b.ms3, a.ms2 - b.ms2, a.ms1 - b.ms1)) AS mean_gap_ms
FROM entries a JOIN entries b USING (race_id, constructor_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
