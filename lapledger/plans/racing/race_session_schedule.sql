WITH sessions AS (
    SELECT race_id, as_date(r.date) AS race_date,
           unnest(['fp1', 'fp2', 'fp3', 'quali', 'sprint', 'race']) AS session,
           unnest([fp1_date, fp2_date, fp3_date, quali_date, sprint_date, date]) AS date_cell,
           unnest([fp1_time, fp2_time, fp3_time, quali_time, sprint_time, time]) AS time_cell
    FROM races r
)
SELECT race_id, session, as_date(date_cell) AS session_date, session_date + as_clock(time_cell) AS starts_at,
       (race_date - session_date)::INTEGER AS days_before_race
FROM sessions
WHERE date_cell <> '\N'
