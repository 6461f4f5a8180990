-- Fours and sixes per batter and season.
SELECT season, striker,
       COUNT(CASE WHEN runs_scored = 4 THEN 1 END) AS fours,
       COUNT(CASE WHEN runs_scored = 6 THEN 1 END) AS sixes
FROM ball_by_ball
WHERE striker IS NOT NULL
GROUP BY season, striker
HAVING COUNT(CASE WHEN runs_scored IN (4, 6) THEN 1 END) > 0
