-- Distinct text values starting with U+FFFD in the player list and the roster.
SELECT 'player' AS table_name, attribute, value, COUNT(*) AS rows
FROM (SELECT CAST(player_name AS VARCHAR) AS player_name, CAST(dob AS VARCHAR) AS dob, CAST(batting_hand AS VARCHAR) AS batting_hand, CAST(bowling_skill AS VARCHAR) AS bowling_skill, CAST(country_name AS VARCHAR) AS country_name FROM player) UNPIVOT INCLUDE NULLS (value FOR attribute IN (player_name, dob, batting_hand, bowling_skill, country_name))
WHERE starts_with(value, chr(65533))
GROUP BY attribute, value
UNION ALL
SELECT 'player_match' AS table_name, attribute, value, COUNT(*) AS rows
FROM (SELECT CAST(player_name AS VARCHAR) AS player_name, CAST(dob AS VARCHAR) AS dob, CAST(batting_hand AS VARCHAR) AS batting_hand, CAST(bowling_skill AS VARCHAR) AS bowling_skill, CAST(country_name AS VARCHAR) AS country_name, CAST(role_desc AS VARCHAR) AS role_desc, CAST(player_team AS VARCHAR) AS player_team, CAST(opposit_team AS VARCHAR) AS opposit_team, CAST(batting_status AS VARCHAR) AS batting_status, CAST(bowling_status AS VARCHAR) AS bowling_status, CAST(player_captain AS VARCHAR) AS player_captain, CAST(opposit_captain AS VARCHAR) AS opposit_captain, CAST(player_keeper AS VARCHAR) AS player_keeper, CAST(opposit_keeper AS VARCHAR) AS opposit_keeper FROM player_match) UNPIVOT INCLUDE NULLS (value FOR attribute IN (player_name, dob, batting_hand, bowling_skill, country_name, role_desc, player_team, opposit_team, batting_status, bowling_status, player_captain, opposit_captain, player_keeper, opposit_keeper))
WHERE starts_with(value, chr(65533))
GROUP BY attribute, value
