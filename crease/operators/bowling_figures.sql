-- Bowling figures per match innings and bowler.
SELECT match_id, innings_no, bowler,
       COUNT(CASE WHEN extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs') THEN 1 END) AS balls,
       COUNT(DISTINCT over_id) AS overs,
       CAST(SUM(COALESCE(runs_scored, 0) + COALESCE(wides, 0) + COALESCE(noballs, 0)) AS BIGINT) AS runs_conceded,
       COUNT(CASE WHEN bowler_wicket THEN 1 END) AS wickets
FROM ball_by_ball
WHERE bowler IS NOT NULL
GROUP BY match_id, innings_no, bowler
