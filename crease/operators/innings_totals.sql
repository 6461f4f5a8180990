-- Runs, wickets, deliveries and legal balls of every innings.
SELECT match_id, innings_no,
       CAST(SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS BIGINT) AS total_runs,
       COUNT(player_out) AS wickets,
       COUNT(*) AS deliveries,
       COUNT(CASE WHEN extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs') THEN 1 END) AS legal_balls
FROM ball_by_ball
GROUP BY match_id, innings_no
