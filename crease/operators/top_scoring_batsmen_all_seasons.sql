-- Runs off the bat per batter name and season of the match, all seasons.
SELECT p.player_name,
       m.season_year,
       CAST(SUM(b.runs_scored) AS BIGINT) AS total_runs
FROM ball_by_ball b
JOIN match_details m ON b.match_id = m.match_id
JOIN player_match pm ON m.match_id = pm.match_id AND b.striker = pm.player_id
JOIN player p ON p.player_id = pm.player_id
WHERE pm.player_match_sk <> -1
GROUP BY p.player_name, m.season_year
ORDER BY m.season_year, total_runs DESC NULLS LAST, p.player_name NULLS FIRST
