WITH innings AS (
  SELECT season, match_id, innings_no,
         SUM(CASE WHEN over_id <= 6 THEN COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0) END) AS powerplay_runs,
         SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS final_total
  FROM ball_by_ball
  GROUP BY season, match_id, innings_no
  HAVING MIN(over_id) <= 6 AND MAX(over_id) > 6
),
seasons AS (SELECT DISTINCT season FROM innings),
lines AS (
  SELECT s.season, AVG(e.final_total) AS baseline_total, AVG(e.powerplay_runs) AS mean_runs,
         CASE WHEN VAR_POP(e.powerplay_runs) > 0 THEN REGR_SLOPE(e.final_total, e.powerplay_runs) ELSE 0 END AS slope
  FROM seasons s JOIN innings e ON e.season < s.season
  GROUP BY s.season
)
SELECT i.season, i.match_id, i.innings_no, CAST(i.powerplay_runs AS BIGINT) AS powerplay_runs,
       CAST(i.final_total AS BIGINT) AS final_total, l.baseline_total,
       l.baseline_total + l.slope * (i.powerplay_runs - l.mean_runs) AS predicted_total
FROM innings i JOIN lines l USING (season)
