-- Runs per ball and wicket counts per bowler name in the first six overs of one season.
SELECT p.player_name,
       AVG(b.runs_scored) AS avg_runs_per_ball,
       COUNT(b.bowler_wicket) AS total_wickets,
       CAST({season} AS INTEGER) AS season_year,
       COUNT(CASE WHEN b.bowler_wicket THEN 1 END) AS wickets_taken
FROM ball_by_ball b
JOIN player_match pm ON b.match_id = pm.match_id AND b.bowler = pm.player_id
JOIN player p ON p.player_id = pm.player_id
WHERE b.season = {season}
  AND b.over_id <= 6
  AND pm.season_year = {season}
  AND pm.player_match_sk <> -1
GROUP BY p.player_name
ORDER BY avg_runs_per_ball NULLS FIRST, total_wickets DESC, p.player_name NULLS FIRST
