-- Career batting record of every batter.
WITH innings AS (
    SELECT striker AS player_id, match_id, innings_no,
           SUM(COALESCE(runs_scored, 0)) AS runs,
           COUNT(CASE WHEN extra_type IS NULL OR extra_type <> 'wides' THEN 1 END) AS balls_faced
    FROM ball_by_ball WHERE striker IS NOT NULL
    GROUP BY striker, match_id, innings_no
),
career AS (
    SELECT player_id, COUNT(DISTINCT match_id) AS matches, COUNT(*) AS innings,
           SUM(runs) AS runs, SUM(balls_faced) AS balls_faced, MAX(runs) AS highest_score
    FROM innings GROUP BY player_id
),
outs AS (
    SELECT player_out AS player_id, COUNT(*) AS dismissals
    FROM ball_by_ball WHERE player_out IS NOT NULL GROUP BY player_out
),
names AS (
    SELECT player_id, MIN(player_name) AS player_name FROM player GROUP BY player_id
)
SELECT c.player_id, n.player_name, c.matches, c.innings,
       CAST(c.runs AS BIGINT) AS runs, CAST(c.balls_faced AS BIGINT) AS balls_faced,
       CAST(COALESCE(o.dismissals, 0) AS BIGINT) AS dismissals,
       CASE WHEN c.balls_faced > 0 THEN (c.runs * 20000 + c.balls_faced) // (2 * c.balls_faced) / 100.0 END AS strike_rate,
       CAST(c.highest_score AS BIGINT) AS highest_score
FROM career c
LEFT JOIN outs o ON o.player_id = c.player_id
LEFT JOIN names n ON n.player_id = c.player_id
