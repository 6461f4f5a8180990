-- Up to 1,000 smallest distinct values (as text, NULL first) of every match column.
WITH vals AS (
    SELECT DISTINCT attribute, value FROM (SELECT CAST(match_sk AS VARCHAR) AS match_sk, CAST(match_id AS VARCHAR) AS match_id, CAST(team1 AS VARCHAR) AS team1, CAST(team2 AS VARCHAR) AS team2, CAST(match_date AS VARCHAR) AS match_date, CAST(season_year AS VARCHAR) AS season_year, CAST(venue_name AS VARCHAR) AS venue_name, CAST(city_name AS VARCHAR) AS city_name, CAST(country_name AS VARCHAR) AS country_name, CAST(toss_winner AS VARCHAR) AS toss_winner, CAST(match_winner AS VARCHAR) AS match_winner, CAST(toss_name AS VARCHAR) AS toss_name, CAST(win_type AS VARCHAR) AS win_type, CAST(outcome_type AS VARCHAR) AS outcome_type, CAST(manofmach AS VARCHAR) AS manofmach, CAST(win_margin AS VARCHAR) AS win_margin, CAST(country_id AS VARCHAR) AS country_id FROM match_details) UNPIVOT INCLUDE NULLS (value FOR attribute IN (match_sk, match_id, team1, team2, match_date, season_year, venue_name, city_name, country_name, toss_winner, match_winner, toss_name, win_type, outcome_type, manofmach, win_margin, country_id))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY value ASC NULLS FIRST) AS r FROM vals
)
SELECT attribute, value FROM ranked WHERE r <= 1000
