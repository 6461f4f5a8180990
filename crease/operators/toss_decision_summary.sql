-- How often the toss winner won, per season and toss decision.
WITH m AS (SELECT DISTINCT * FROM match_details WHERE toss_name IS NOT NULL),
c AS (
    SELECT season_year, toss_name, COUNT(*) AS matches,
           COUNT(CASE WHEN toss_winner = match_winner THEN 1 END) AS toss_winner_won
    FROM m GROUP BY season_year, toss_name
)
SELECT season_year, toss_name, matches, toss_winner_won,
       (toss_winner_won * 20000 + matches) // (2 * matches) / 100.0 AS win_pct
FROM c
