-- Rows whose date text is present but not a valid month-first date.
SELECT 'player' AS table_name, 'dob' AS column_name, CAST(player_id AS BIGINT) AS row_id, dob AS raw_value, COUNT(*) AS bad_rows
FROM player WHERE dob IS NOT NULL AND NOT (strftime(try_strptime(dob, '%m/%d/%Y'), '%d-%m-%Y') IS NOT NULL AND regexp_full_match(dob, '[0-9]+/[0-9]+/[0-9]{4}'))
GROUP BY player_id, dob
UNION ALL
SELECT 'player_match' AS table_name, 'dob' AS column_name, CAST(player_match_sk AS BIGINT) AS row_id, dob AS raw_value, COUNT(*) AS bad_rows
FROM player_match WHERE dob IS NOT NULL AND NOT (strftime(try_strptime(dob, '%m/%d/%Y'), '%d-%m-%Y') IS NOT NULL AND regexp_full_match(dob, '[0-9]+/[0-9]+/[0-9]{4}'))
GROUP BY player_match_sk, dob
UNION ALL
SELECT 'match_details' AS table_name, 'match_date' AS column_name, CAST(match_id AS BIGINT) AS row_id, match_date AS raw_value, COUNT(*) AS bad_rows
FROM match_details WHERE match_date IS NOT NULL AND NOT (strftime(try_strptime(match_date, '%m/%d/%Y'), '%d-%m-%Y') IS NOT NULL AND regexp_full_match(match_date, '[0-9]+/[0-9]+/[0-9]{4}'))
GROUP BY match_id, match_date
