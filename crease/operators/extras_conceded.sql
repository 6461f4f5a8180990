-- Extras given away per season and bowling team, by kind.
SELECT season, bowlingteam_sk,
       CAST(SUM(COALESCE(wides, 0)) AS BIGINT) AS wides,
       CAST(SUM(COALESCE(noballs, 0)) AS BIGINT) AS noballs,
       CAST(SUM(COALESCE(byes, 0)) AS BIGINT) AS byes,
       CAST(SUM(COALESCE(legbyes, 0)) AS BIGINT) AS legbyes,
       CAST(SUM(COALESCE(penalty, 0)) AS BIGINT) AS penalty,
       CAST(SUM(COALESCE(extra_runs, 0)) AS BIGINT) AS extras_total
FROM ball_by_ball
GROUP BY season, bowlingteam_sk
