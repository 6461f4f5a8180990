-- Dismissals of each kind per season.
SELECT season, out_type, COUNT(*) AS dismissals
FROM ball_by_ball
WHERE out_type IS NOT NULL AND out_type <> 'Not Applicable'
GROUP BY season, out_type
