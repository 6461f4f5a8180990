-- Mean runs per ball faced per batter name over deliveries in matches the batter's team won.
SELECT p.player_name,
       AVG(b.runs_scored) AS avg_runs_in_wins,
       COUNT(*) AS innings_played,
       CAST({season} AS INTEGER) AS season_year,
       COUNT(DISTINCT b.match_id) AS matches_batted
FROM ball_by_ball b
JOIN player_match pm ON b.match_id = pm.match_id AND b.striker = pm.player_id
JOIN player p ON p.player_id = pm.player_id
JOIN match_details m ON pm.match_id = m.match_id
WHERE b.season = {season}
  AND pm.season_year = {season}
  AND pm.player_match_sk <> -1
  AND m.season_year = {season}
  AND m.match_winner = pm.player_team
GROUP BY p.player_name
ORDER BY avg_runs_in_wins NULLS FIRST, p.player_name NULLS FIRST
