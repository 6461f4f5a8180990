WITH sums AS (
    SELECT match_id,
           coalesce(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) FILTER (innings_no = 1), 0) + 1 AS target,
           sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) FILTER (innings_no = 2) AS made,
           count(*) FILTER (innings_no = 2 AND coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS balls,
           count(player_out) FILTER (innings_no = 2) AS wickets
    FROM ball_by_ball
    GROUP BY match_id
)
SELECT match_id,
       target::BIGINT AS target,
       greatest(target - made, 0)::BIGINT AS runs_needed,
       greatest(120 - balls, 0)::BIGINT AS balls_left,
       greatest(10 - wickets, 0)::BIGINT AS wickets_left
FROM sums
WHERE made IS NOT NULL
