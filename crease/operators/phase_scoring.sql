-- Runs and run rate per season, batting team and phase of the innings.
WITH phased AS (
    SELECT season, battingteam_sk,
           CASE WHEN over_id BETWEEN 1 AND 6 THEN 'powerplay'
                WHEN over_id BETWEEN 7 AND 15 THEN 'middle'
                WHEN over_id BETWEEN 16 AND 20 THEN 'death'
                ELSE 'other' END AS phase,
           COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0) AS runs
    FROM ball_by_ball
)
SELECT season, battingteam_sk, phase,
       CAST(SUM(runs) AS BIGINT) AS runs,
       COUNT(*) AS deliveries,
       SUM(runs) * 6.0 / COUNT(*) AS run_rate
FROM phased
GROUP BY season, battingteam_sk, phase
