-- Rows of each raw table as landed unchanged.
SELECT 'raw' AS zone, 'team' AS table_name, COUNT(*) AS row_count FROM team
UNION ALL
SELECT 'raw' AS zone, 'player' AS table_name, COUNT(*) AS row_count FROM player
UNION ALL
SELECT 'raw' AS zone, 'match_details' AS table_name, COUNT(*) AS row_count FROM match_details
UNION ALL
SELECT 'raw' AS zone, 'player_match' AS table_name, COUNT(*) AS row_count FROM player_match
UNION ALL
SELECT 'raw' AS zone, 'ball_by_ball' AS table_name, COUNT(*) AS row_count FROM ball_by_ball
