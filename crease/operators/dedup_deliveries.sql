-- One copy of each distinct whole delivery row.
SELECT DISTINCT * FROM ball_by_ball
