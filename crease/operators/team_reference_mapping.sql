-- Raw team references of the deliveries resolved to team ids, by id text first, then by name.
WITH refs AS (
    SELECT 'team_batting' AS attribute, team_batting AS value, COUNT(*) AS row_count
    FROM ball_by_ball WHERE team_batting IS NOT NULL GROUP BY team_batting
    UNION ALL
    SELECT 'team_bowling', team_bowling, COUNT(*)
    FROM ball_by_ball WHERE team_bowling IS NOT NULL GROUP BY team_bowling
)
SELECT attribute, value,
       COALESCE((SELECT MIN(t.team_id) FROM team t WHERE CAST(t.team_id AS VARCHAR) = refs.value),
                (SELECT MIN(t.team_id) FROM team t WHERE t.team_name = refs.value)) AS team_id,
       row_count
FROM refs
