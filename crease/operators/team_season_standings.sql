-- League table per season: played, won, lost and no result for every team.
WITH m AS (SELECT DISTINCT * FROM match_details),
entries AS (
    SELECT season_year, team1 AS team, match_winner FROM m
    UNION ALL
    SELECT season_year, team2 AS team, match_winner FROM m
)
SELECT season_year, team,
       COUNT(*) AS played,
       COUNT(CASE WHEN match_winner = team THEN 1 END) AS won,
       COUNT(*) - COUNT(CASE WHEN match_winner = team THEN 1 END) - COUNT(CASE WHEN match_winner IS NULL THEN 1 END) AS lost,
       COUNT(CASE WHEN match_winner IS NULL THEN 1 END) AS no_result
FROM entries
GROUP BY season_year, team
