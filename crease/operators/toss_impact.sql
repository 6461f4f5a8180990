-- Whether the toss winner won the match, for each match of one season with a toss decision.
SELECT match_id,
       toss_winner,
       toss_name,
       match_winner,
       CASE WHEN toss_winner = match_winner THEN 'Won' ELSE 'Lost' END AS match_outcome,
       CAST({season} AS INTEGER) AS season_year
FROM match_details
WHERE season_year = {season} AND toss_name IS NOT NULL
ORDER BY match_id
