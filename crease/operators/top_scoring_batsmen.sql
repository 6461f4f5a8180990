-- Runs off the bat per batter name in one season, by a row-by-row join of every input.
SELECT p.player_name,
       CAST({season} AS INTEGER) AS season_year,
       CAST(SUM(b.runs_scored) AS BIGINT) AS total_runs
FROM ball_by_ball b
JOIN match_details m ON b.match_id = m.match_id
JOIN player_match pm ON m.match_id = pm.match_id AND b.striker = pm.player_id
JOIN player p ON p.player_id = pm.player_id
WHERE b.season = {season}
  AND m.season_year = {season}
  AND pm.season_year = {season}
  AND pm.player_match_sk <> -1
GROUP BY p.player_name
ORDER BY total_runs DESC NULLS LAST, p.player_name NULLS FIRST
