-- Rows of each processed table after loading one season.
SELECT 'processed' AS zone, 'teams' AS table_name, COUNT(*) AS row_count FROM team
UNION ALL SELECT 'processed', 'players', COUNT(*) FROM player
UNION ALL SELECT 'processed', 'matches', COUNT(*) FROM match_details WHERE season_year = {season}
UNION ALL SELECT 'processed', 'player_matches', COUNT(*) FROM player_match WHERE season_year = {season} AND player_match_sk <> -1
UNION ALL SELECT 'processed', 'deliveries', COUNT(*) FROM ball_by_ball WHERE season = {season}
