-- Batting card per match innings and striker.
SELECT b.match_id, b.innings_no, b.striker,
       CAST(SUM(COALESCE(b.runs_scored, 0)) AS BIGINT) AS runs,
       COUNT(CASE WHEN b.extra_type IS NULL OR b.extra_type <> 'wides' THEN 1 END) AS balls_faced,
       COUNT(CASE WHEN b.runs_scored = 4 THEN 1 END) AS fours,
       COUNT(CASE WHEN b.runs_scored = 6 THEN 1 END) AS sixes,
       EXISTS (SELECT 1 FROM ball_by_ball o
               WHERE o.match_id = b.match_id AND o.innings_no = b.innings_no AND o.player_out = b.striker) AS dismissed
FROM ball_by_ball b
WHERE b.striker IS NOT NULL
GROUP BY b.match_id, b.innings_no, b.striker
