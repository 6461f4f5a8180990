-- Matches captained and won by each captain.
SELECT player_id,
       COUNT(DISTINCT match_id) AS matches,
       COUNT(DISTINCT CASE WHEN isplayers_team_won THEN match_id END) AS wins
FROM player_match
WHERE player_match_sk <> -1 AND role_desc IN ('Captain', 'CaptainKeeper')
GROUP BY player_id
