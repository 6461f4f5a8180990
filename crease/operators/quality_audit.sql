-- Null-like cells and repeated whole rows of each raw table, with the verdict.
SELECT 'team' AS table_name,
       COUNT(*) AS row_count,
       CAST(COUNT(CASE WHEN (team_sk IS NULL OR lower(CAST(team_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (team_id IS NULL OR lower(CAST(team_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (team_name IS NULL OR lower(CAST(team_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS BIGINT) AS null_like_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM team)) AS duplicate_rows,
       CASE WHEN COUNT(*) > (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM team))
            THEN 'Duplicates Found' ELSE 'No Duplicates Found' END AS verdict
FROM team
UNION ALL
SELECT 'player' AS table_name,
       COUNT(*) AS row_count,
       CAST(COUNT(CASE WHEN (player_sk IS NULL OR lower(CAST(player_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_id IS NULL OR lower(CAST(player_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_name IS NULL OR lower(CAST(player_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (dob IS NULL OR lower(CAST(dob AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (batting_hand IS NULL OR lower(CAST(batting_hand AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowling_skill IS NULL OR lower(CAST(bowling_skill AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (country_name IS NULL OR lower(CAST(country_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS BIGINT) AS null_like_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM player)) AS duplicate_rows,
       CASE WHEN COUNT(*) > (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM player))
            THEN 'Duplicates Found' ELSE 'No Duplicates Found' END AS verdict
FROM player
UNION ALL
SELECT 'match_details' AS table_name,
       COUNT(*) AS row_count,
       CAST(COUNT(CASE WHEN (match_sk IS NULL OR lower(CAST(match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (match_id IS NULL OR lower(CAST(match_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (team1 IS NULL OR lower(CAST(team1 AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (team2 IS NULL OR lower(CAST(team2 AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (match_date IS NULL OR lower(CAST(match_date AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (season_year IS NULL OR lower(CAST(season_year AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (venue_name IS NULL OR lower(CAST(venue_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (city_name IS NULL OR lower(CAST(city_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (country_name IS NULL OR lower(CAST(country_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (toss_winner IS NULL OR lower(CAST(toss_winner AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (match_winner IS NULL OR lower(CAST(match_winner AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (toss_name IS NULL OR lower(CAST(toss_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (win_type IS NULL OR lower(CAST(win_type AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (outcome_type IS NULL OR lower(CAST(outcome_type AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (manofmach IS NULL OR lower(CAST(manofmach AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (win_margin IS NULL OR lower(CAST(win_margin AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (country_id IS NULL OR lower(CAST(country_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS BIGINT) AS null_like_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM match_details)) AS duplicate_rows,
       CASE WHEN COUNT(*) > (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM match_details))
            THEN 'Duplicates Found' ELSE 'No Duplicates Found' END AS verdict
FROM match_details
UNION ALL
SELECT 'player_match' AS table_name,
       COUNT(*) AS row_count,
       CAST(COUNT(CASE WHEN (player_match_sk IS NULL OR lower(CAST(player_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (playermatch_key IS NULL OR lower(CAST(playermatch_key AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (match_id IS NULL OR lower(CAST(match_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_id IS NULL OR lower(CAST(player_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_name IS NULL OR lower(CAST(player_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (dob IS NULL OR lower(CAST(dob AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (batting_hand IS NULL OR lower(CAST(batting_hand AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowling_skill IS NULL OR lower(CAST(bowling_skill AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (country_name IS NULL OR lower(CAST(country_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (role_desc IS NULL OR lower(CAST(role_desc AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_team IS NULL OR lower(CAST(player_team AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (opposit_team IS NULL OR lower(CAST(opposit_team AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (season_year IS NULL OR lower(CAST(season_year AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (is_manofthematch IS NULL OR lower(CAST(is_manofthematch AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (age_as_on_match IS NULL OR lower(CAST(age_as_on_match AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (isplayers_team_won IS NULL OR lower(CAST(isplayers_team_won AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (batting_status IS NULL OR lower(CAST(batting_status AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowling_status IS NULL OR lower(CAST(bowling_status AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_captain IS NULL OR lower(CAST(player_captain AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (opposit_captain IS NULL OR lower(CAST(opposit_captain AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_keeper IS NULL OR lower(CAST(player_keeper AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (opposit_keeper IS NULL OR lower(CAST(opposit_keeper AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS BIGINT) AS null_like_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM player_match)) AS duplicate_rows,
       CASE WHEN COUNT(*) > (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM player_match))
            THEN 'Duplicates Found' ELSE 'No Duplicates Found' END AS verdict
FROM player_match
UNION ALL
SELECT 'ball_by_ball' AS table_name,
       COUNT(*) AS row_count,
       CAST(COUNT(CASE WHEN (match_id IS NULL OR lower(CAST(match_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (over_id IS NULL OR lower(CAST(over_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (ball_id IS NULL OR lower(CAST(ball_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (innings_no IS NULL OR lower(CAST(innings_no AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (team_batting IS NULL OR lower(CAST(team_batting AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (team_bowling IS NULL OR lower(CAST(team_bowling AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (striker_batting_position IS NULL OR lower(CAST(striker_batting_position AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (extra_type IS NULL OR lower(CAST(extra_type AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (runs_scored IS NULL OR lower(CAST(runs_scored AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (extra_runs IS NULL OR lower(CAST(extra_runs AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (wides IS NULL OR lower(CAST(wides AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (legbyes IS NULL OR lower(CAST(legbyes AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (byes IS NULL OR lower(CAST(byes AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (noballs IS NULL OR lower(CAST(noballs AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (penalty IS NULL OR lower(CAST(penalty AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowler_extras IS NULL OR lower(CAST(bowler_extras AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (out_type IS NULL OR lower(CAST(out_type AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (caught IS NULL OR lower(CAST(caught AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowled IS NULL OR lower(CAST(bowled AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (run_out IS NULL OR lower(CAST(run_out AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (lbw IS NULL OR lower(CAST(lbw AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (retired_hurt IS NULL OR lower(CAST(retired_hurt AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (stumped IS NULL OR lower(CAST(stumped AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (caught_and_bowled IS NULL OR lower(CAST(caught_and_bowled AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (hit_wicket IS NULL OR lower(CAST(hit_wicket AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (obstructingfeild IS NULL OR lower(CAST(obstructingfeild AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowler_wicket IS NULL OR lower(CAST(bowler_wicket AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (match_date IS NULL OR lower(CAST(match_date AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (season IS NULL OR lower(CAST(season AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (striker IS NULL OR lower(CAST(striker AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (non_striker IS NULL OR lower(CAST(non_striker AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowler IS NULL OR lower(CAST(bowler AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_out IS NULL OR lower(CAST(player_out AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (fielders IS NULL OR lower(CAST(fielders AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (striker_match_sk IS NULL OR lower(CAST(striker_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (strikersk IS NULL OR lower(CAST(strikersk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (nonstriker_match_sk IS NULL OR lower(CAST(nonstriker_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (nonstriker_sk IS NULL OR lower(CAST(nonstriker_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (fielder_match_sk IS NULL OR lower(CAST(fielder_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (fielder_sk IS NULL OR lower(CAST(fielder_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowler_match_sk IS NULL OR lower(CAST(bowler_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowler_sk IS NULL OR lower(CAST(bowler_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (playerout_match_sk IS NULL OR lower(CAST(playerout_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (battingteam_sk IS NULL OR lower(CAST(battingteam_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (bowlingteam_sk IS NULL OR lower(CAST(bowlingteam_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (keeper_catch IS NULL OR lower(CAST(keeper_catch AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (player_out_sk IS NULL OR lower(CAST(player_out_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) + COUNT(CASE WHEN (matchdatesk IS NULL OR lower(CAST(matchdatesk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS BIGINT) AS null_like_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ball_by_ball)) AS duplicate_rows,
       CASE WHEN COUNT(*) > (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ball_by_ball))
            THEN 'Duplicates Found' ELSE 'No Duplicates Found' END AS verdict
FROM ball_by_ball
