-- Head-to-head record of every pair of teams over all seasons.
WITH m AS (SELECT DISTINCT * FROM match_details),
pairs AS (
    SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, match_winner FROM m
)
SELECT team_a, team_b,
       COUNT(*) AS matches,
       COUNT(CASE WHEN match_winner = team_a THEN 1 END) AS team_a_wins,
       COUNT(CASE WHEN match_winner = team_b THEN 1 END) AS team_b_wins,
       COUNT(CASE WHEN match_winner IS NULL THEN 1 END) AS no_result,
       COUNT(CASE WHEN match_winner <> team_a AND match_winner <> team_b THEN 1 END) AS other
FROM pairs
GROUP BY team_a, team_b
