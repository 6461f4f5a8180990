-- Catches as keeper and stumpings per season and fielder.
SELECT season, fielders,
       COUNT(CASE WHEN COALESCE(caught, false) AND COALESCE(keeper_catch, false) THEN 1 END) AS keeper_catches,
       COUNT(CASE WHEN COALESCE(stumped, false) THEN 1 END) AS stumpings
FROM ball_by_ball
WHERE fielders IS NOT NULL
GROUP BY season, fielders
HAVING COUNT(CASE WHEN COALESCE(caught, false) AND COALESCE(keeper_catch, false) THEN 1 END) > 0
    OR COUNT(CASE WHEN COALESCE(stumped, false) THEN 1 END) > 0
