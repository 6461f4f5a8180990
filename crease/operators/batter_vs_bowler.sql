-- Balls, runs and dismissals of every batter against every bowler.
SELECT striker, bowler,
       COUNT(CASE WHEN extra_type IS NULL OR extra_type <> 'wides' THEN 1 END) AS balls,
       CAST(SUM(COALESCE(runs_scored, 0)) AS BIGINT) AS runs,
       COUNT(CASE WHEN bowler_wicket AND player_out = striker THEN 1 END) AS dismissals
FROM ball_by_ball
WHERE striker IS NOT NULL AND bowler IS NOT NULL
GROUP BY striker, bowler
