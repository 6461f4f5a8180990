-- Mean and highest match score per venue in one season, from runs off the bat.
WITH per_match AS (
    SELECT b.match_id, m.venue_name, SUM(b.runs_scored) AS total_runs
    FROM ball_by_ball b
    JOIN match_details m ON b.match_id = m.match_id
    WHERE b.season = {season} AND m.season_year = {season}
    GROUP BY b.match_id, m.venue_name
)
SELECT venue_name,
       AVG(total_runs) AS average_score,
       CAST(MAX(total_runs) AS BIGINT) AS highest_score,
       CAST({season} AS INTEGER) AS season_year
FROM per_match
GROUP BY venue_name
ORDER BY average_score DESC NULLS LAST, venue_name NULLS FIRST
