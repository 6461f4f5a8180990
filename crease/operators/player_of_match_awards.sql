-- Player-of-the-match awards per season and name.
SELECT season_year, manofmach, COUNT(*) AS awards
FROM (SELECT DISTINCT * FROM match_details)
WHERE manofmach IS NOT NULL
GROUP BY season_year, manofmach
