-- Deliveries per raw value of batting team, bowling team and season.
SELECT attribute, value, COUNT(*) AS row_count
FROM (SELECT CAST(team_batting AS VARCHAR) AS team_batting, CAST(team_bowling AS VARCHAR) AS team_bowling, CAST(season AS VARCHAR) AS season FROM ball_by_ball) UNPIVOT INCLUDE NULLS (value FOR attribute IN (team_batting, team_bowling, season))
GROUP BY attribute, value
