-- Deliveries pointing to a missing match, or to a striker or bowler missing from the roster.
WITH roster AS (SELECT DISTINCT match_id, player_id FROM player_match WHERE player_match_sk <> -1),
flags AS (
    SELECT b.match_id,
           b.match_id NOT IN (SELECT match_id FROM match_details) AS match_missing,
           NOT EXISTS (SELECT 1 FROM roster r WHERE r.match_id = b.match_id AND r.player_id = b.striker) AS striker_missing,
           NOT EXISTS (SELECT 1 FROM roster r WHERE r.match_id = b.match_id AND r.player_id = b.bowler) AS bowler_missing
    FROM ball_by_ball b
)
SELECT 'match_missing' AS check_name, COUNT(CASE WHEN match_missing THEN 1 END) AS row_count,
       COUNT(DISTINCT CASE WHEN match_missing THEN match_id END) AS match_count FROM flags
UNION ALL
SELECT 'striker_not_on_roster', COUNT(CASE WHEN striker_missing THEN 1 END),
       COUNT(DISTINCT CASE WHEN striker_missing THEN match_id END) FROM flags
UNION ALL
SELECT 'bowler_not_on_roster', COUNT(CASE WHEN bowler_missing THEN 1 END),
       COUNT(DISTINCT CASE WHEN bowler_missing THEN match_id END) FROM flags
