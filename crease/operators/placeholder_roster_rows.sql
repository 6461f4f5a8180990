-- Placeholder roster rows per season, and those that repeat a real (match, player).
SELECT season_year,
       COUNT(*) AS placeholder_rows,
       COUNT(CASE WHEN EXISTS (SELECT 1 FROM player_match r
                               WHERE r.player_match_sk <> -1 AND r.match_id = p.match_id AND r.player_id = p.player_id)
                  THEN 1 END) AS shadowing_rows
FROM player_match p
WHERE player_match_sk = -1
GROUP BY season_year
