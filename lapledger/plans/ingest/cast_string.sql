SELECT race_id, circuit_id::VARCHAR AS circuit_text, year::VARCHAR AS year_text, round::VARCHAR AS round_text,
       date::VARCHAR AS date_text, name AS name_text, time AS time_text
FROM typed_races
