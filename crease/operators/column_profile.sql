-- Profile of every delivery column, values read as text.
WITH counts AS (
    SELECT attribute, value, COUNT(*) AS n
    FROM (SELECT CAST(match_id AS VARCHAR) AS match_id, CAST(over_id AS VARCHAR) AS over_id, CAST(ball_id AS VARCHAR) AS ball_id, CAST(innings_no AS VARCHAR) AS innings_no, CAST(team_batting AS VARCHAR) AS team_batting, CAST(team_bowling AS VARCHAR) AS team_bowling, CAST(striker_batting_position AS VARCHAR) AS striker_batting_position, CAST(extra_type AS VARCHAR) AS extra_type, CAST(runs_scored AS VARCHAR) AS runs_scored, CAST(extra_runs AS VARCHAR) AS extra_runs, CAST(wides AS VARCHAR) AS wides, CAST(legbyes AS VARCHAR) AS legbyes, CAST(byes AS VARCHAR) AS byes, CAST(noballs AS VARCHAR) AS noballs, CAST(penalty AS VARCHAR) AS penalty, CAST(bowler_extras AS VARCHAR) AS bowler_extras, CAST(out_type AS VARCHAR) AS out_type, CAST(caught AS VARCHAR) AS caught, CAST(bowled AS VARCHAR) AS bowled, CAST(run_out AS VARCHAR) AS run_out, CAST(lbw AS VARCHAR) AS lbw, CAST(retired_hurt AS VARCHAR) AS retired_hurt, CAST(stumped AS VARCHAR) AS stumped, CAST(caught_and_bowled AS VARCHAR) AS caught_and_bowled, CAST(hit_wicket AS VARCHAR) AS hit_wicket, CAST(obstructingfeild AS VARCHAR) AS obstructingfeild, CAST(bowler_wicket AS VARCHAR) AS bowler_wicket, CAST(match_date AS VARCHAR) AS match_date, CAST(season AS VARCHAR) AS season, CAST(striker AS VARCHAR) AS striker, CAST(non_striker AS VARCHAR) AS non_striker, CAST(bowler AS VARCHAR) AS bowler, CAST(player_out AS VARCHAR) AS player_out, CAST(fielders AS VARCHAR) AS fielders, CAST(striker_match_sk AS VARCHAR) AS striker_match_sk, CAST(strikersk AS VARCHAR) AS strikersk, CAST(nonstriker_match_sk AS VARCHAR) AS nonstriker_match_sk, CAST(nonstriker_sk AS VARCHAR) AS nonstriker_sk, CAST(fielder_match_sk AS VARCHAR) AS fielder_match_sk, CAST(fielder_sk AS VARCHAR) AS fielder_sk, CAST(bowler_match_sk AS VARCHAR) AS bowler_match_sk, CAST(bowler_sk AS VARCHAR) AS bowler_sk, CAST(playerout_match_sk AS VARCHAR) AS playerout_match_sk, CAST(battingteam_sk AS VARCHAR) AS battingteam_sk, CAST(bowlingteam_sk AS VARCHAR) AS bowlingteam_sk, CAST(keeper_catch AS VARCHAR) AS keeper_catch, CAST(player_out_sk AS VARCHAR) AS player_out_sk, CAST(matchdatesk AS VARCHAR) AS matchdatesk FROM ball_by_ball) UNPIVOT INCLUDE NULLS (value FOR attribute IN (match_id, over_id, ball_id, innings_no, team_batting, team_bowling, striker_batting_position, extra_type, runs_scored, extra_runs, wides, legbyes, byes, noballs, penalty, bowler_extras, out_type, caught, bowled, run_out, lbw, retired_hurt, stumped, caught_and_bowled, hit_wicket, obstructingfeild, bowler_wicket, match_date, season, striker, non_striker, bowler, player_out, fielders, striker_match_sk, strikersk, nonstriker_match_sk, nonstriker_sk, fielder_match_sk, fielder_sk, bowler_match_sk, bowler_sk, playerout_match_sk, battingteam_sk, bowlingteam_sk, keeper_catch, player_out_sk, matchdatesk))
    GROUP BY attribute, value
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value ASC NULLS FIRST) AS r
    FROM counts
),
stats AS (
    SELECT attribute,
           SUM(n) AS row_count,
           COUNT(value) AS unique_count,
           COALESCE(SUM(CASE WHEN value IS NULL THEN n END), 0) AS missing_count,
           MIN(value) AS min_value,
           MAX(value) AS max_value,
           SUM(CASE WHEN regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(value AS DOUBLE) * n END) AS sum_value,
           SUM(CASE WHEN regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN n END) AS numeric_rows,
           SUM(length(value) * n) AS total_length
    FROM counts
    GROUP BY attribute
)
SELECT s.attribute,
       CAST(s.row_count AS BIGINT) AS row_count,
       CAST(s.unique_count AS BIGINT) AS unique_count,
       CAST(((s.unique_count) * 20000 + (s.row_count)) // (2 * (s.row_count)) / 100.0 AS VARCHAR) || '%' AS unique_pct,
       CAST(s.missing_count AS BIGINT) AS missing_count,
       CAST(((s.missing_count) * 20000 + (s.row_count)) // (2 * (s.row_count)) / 100.0 AS VARCHAR) || '%' AS missing_pct,
       s.min_value,
       s.max_value,
       round(s.sum_value / s.numeric_rows, 2) AS avg_value,
       s.sum_value,
       (s.total_length * 200 + s.row_count) // (2 * s.row_count) / 100.0 AS avg_length,
       t.value AS top_value,
       CAST(t.n AS BIGINT) AS top_frequency,
       ((t.n) * 20000 + (s.row_count)) // (2 * (s.row_count)) / 100.0 AS top_pct
FROM stats s JOIN ranked t ON s.attribute = t.attribute AND t.r = 1
