-- Rows of each stored report of one season.
SELECT 'presentation' AS zone, 'report1' AS table_name, COUNT(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'presentation' AS zone, 'report2' AS table_name, COUNT(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'presentation' AS zone, 'report3' AS table_name, COUNT(*) AS row_count FROM (
SELECT match_id,
       toss_winner,
       toss_name,
       match_winner,
       CASE WHEN toss_winner = match_winner THEN 'Won' ELSE 'Lost' END AS match_outcome,
       CAST({season} AS INTEGER) AS season_year
FROM match_details
WHERE season_year = {season} AND toss_name IS NOT NULL
ORDER BY match_id
)
UNION ALL
SELECT 'presentation' AS zone, 'report4' AS table_name, COUNT(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'presentation' AS zone, 'report5' AS table_name, COUNT(*) AS row_count FROM (
WITH per_match AS (
    SELECT b.match_id, m.venue_name, SUM(b.runs_scored) AS total_runs
    FROM ball_by_ball b
    JOIN match_details m ON b.match_id = m.match_id
    WHERE b.season = {season} AND m.season_year = {season}
    GROUP BY b.match_id, m.venue_name
)
SELECT venue_name,
       AVG(total_runs) AS average_score,
       CAST(MAX(total_runs) AS BIGINT) AS highest_score,
       CAST({season} AS INTEGER) AS season_year
FROM per_match
GROUP BY venue_name
ORDER BY average_score DESC NULLS LAST, venue_name NULLS FIRST
)
