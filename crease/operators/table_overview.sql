-- Size, width, NULL cells and repeated whole rows of each raw table.
SELECT 'team' AS table_name,
       COUNT(*) AS row_count,
       3 AS column_count,
       CAST(COUNT(CASE WHEN team_sk IS NULL THEN 1 END) + COUNT(CASE WHEN team_id IS NULL THEN 1 END) + COUNT(CASE WHEN team_name IS NULL THEN 1 END) AS BIGINT) AS missing_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM team)) AS duplicate_rows
FROM team
UNION ALL
SELECT 'player' AS table_name,
       COUNT(*) AS row_count,
       7 AS column_count,
       CAST(COUNT(CASE WHEN player_sk IS NULL THEN 1 END) + COUNT(CASE WHEN player_id IS NULL THEN 1 END) + COUNT(CASE WHEN player_name IS NULL THEN 1 END) + COUNT(CASE WHEN dob IS NULL THEN 1 END) + COUNT(CASE WHEN batting_hand IS NULL THEN 1 END) + COUNT(CASE WHEN bowling_skill IS NULL THEN 1 END) + COUNT(CASE WHEN country_name IS NULL THEN 1 END) AS BIGINT) AS missing_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM player)) AS duplicate_rows
FROM player
UNION ALL
SELECT 'match_details' AS table_name,
       COUNT(*) AS row_count,
       17 AS column_count,
       CAST(COUNT(CASE WHEN match_sk IS NULL THEN 1 END) + COUNT(CASE WHEN match_id IS NULL THEN 1 END) + COUNT(CASE WHEN team1 IS NULL THEN 1 END) + COUNT(CASE WHEN team2 IS NULL THEN 1 END) + COUNT(CASE WHEN match_date IS NULL THEN 1 END) + COUNT(CASE WHEN season_year IS NULL THEN 1 END) + COUNT(CASE WHEN venue_name IS NULL THEN 1 END) + COUNT(CASE WHEN city_name IS NULL THEN 1 END) + COUNT(CASE WHEN country_name IS NULL THEN 1 END) + COUNT(CASE WHEN toss_winner IS NULL THEN 1 END) + COUNT(CASE WHEN match_winner IS NULL THEN 1 END) + COUNT(CASE WHEN toss_name IS NULL THEN 1 END) + COUNT(CASE WHEN win_type IS NULL THEN 1 END) + COUNT(CASE WHEN outcome_type IS NULL THEN 1 END) + COUNT(CASE WHEN manofmach IS NULL THEN 1 END) + COUNT(CASE WHEN win_margin IS NULL THEN 1 END) + COUNT(CASE WHEN country_id IS NULL THEN 1 END) AS BIGINT) AS missing_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM match_details)) AS duplicate_rows
FROM match_details
UNION ALL
SELECT 'player_match' AS table_name,
       COUNT(*) AS row_count,
       22 AS column_count,
       CAST(COUNT(CASE WHEN player_match_sk IS NULL THEN 1 END) + COUNT(CASE WHEN playermatch_key IS NULL THEN 1 END) + COUNT(CASE WHEN match_id IS NULL THEN 1 END) + COUNT(CASE WHEN player_id IS NULL THEN 1 END) + COUNT(CASE WHEN player_name IS NULL THEN 1 END) + COUNT(CASE WHEN dob IS NULL THEN 1 END) + COUNT(CASE WHEN batting_hand IS NULL THEN 1 END) + COUNT(CASE WHEN bowling_skill IS NULL THEN 1 END) + COUNT(CASE WHEN country_name IS NULL THEN 1 END) + COUNT(CASE WHEN role_desc IS NULL THEN 1 END) + COUNT(CASE WHEN player_team IS NULL THEN 1 END) + COUNT(CASE WHEN opposit_team IS NULL THEN 1 END) + COUNT(CASE WHEN season_year IS NULL THEN 1 END) + COUNT(CASE WHEN is_manofthematch IS NULL THEN 1 END) + COUNT(CASE WHEN age_as_on_match IS NULL THEN 1 END) + COUNT(CASE WHEN isplayers_team_won IS NULL THEN 1 END) + COUNT(CASE WHEN batting_status IS NULL THEN 1 END) + COUNT(CASE WHEN bowling_status IS NULL THEN 1 END) + COUNT(CASE WHEN player_captain IS NULL THEN 1 END) + COUNT(CASE WHEN opposit_captain IS NULL THEN 1 END) + COUNT(CASE WHEN player_keeper IS NULL THEN 1 END) + COUNT(CASE WHEN opposit_keeper IS NULL THEN 1 END) AS BIGINT) AS missing_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM player_match)) AS duplicate_rows
FROM player_match
UNION ALL
SELECT 'ball_by_ball' AS table_name,
       COUNT(*) AS row_count,
       48 AS column_count,
       CAST(COUNT(CASE WHEN match_id IS NULL THEN 1 END) + COUNT(CASE WHEN over_id IS NULL THEN 1 END) + COUNT(CASE WHEN ball_id IS NULL THEN 1 END) + COUNT(CASE WHEN innings_no IS NULL THEN 1 END) + COUNT(CASE WHEN team_batting IS NULL THEN 1 END) + COUNT(CASE WHEN team_bowling IS NULL THEN 1 END) + COUNT(CASE WHEN striker_batting_position IS NULL THEN 1 END) + COUNT(CASE WHEN extra_type IS NULL THEN 1 END) + COUNT(CASE WHEN runs_scored IS NULL THEN 1 END) + COUNT(CASE WHEN extra_runs IS NULL THEN 1 END) + COUNT(CASE WHEN wides IS NULL THEN 1 END) + COUNT(CASE WHEN legbyes IS NULL THEN 1 END) + COUNT(CASE WHEN byes IS NULL THEN 1 END) + COUNT(CASE WHEN noballs IS NULL THEN 1 END) + COUNT(CASE WHEN penalty IS NULL THEN 1 END) + COUNT(CASE WHEN bowler_extras IS NULL THEN 1 END) + COUNT(CASE WHEN out_type IS NULL THEN 1 END) + COUNT(CASE WHEN caught IS NULL THEN 1 END) + COUNT(CASE WHEN bowled IS NULL THEN 1 END) + COUNT(CASE WHEN run_out IS NULL THEN 1 END) + COUNT(CASE WHEN lbw IS NULL THEN 1 END) + COUNT(CASE WHEN retired_hurt IS NULL THEN 1 END) + COUNT(CASE WHEN stumped IS NULL THEN 1 END) + COUNT(CASE WHEN caught_and_bowled IS NULL THEN 1 END) + COUNT(CASE WHEN hit_wicket IS NULL THEN 1 END) + COUNT(CASE WHEN obstructingfeild IS NULL THEN 1 END) + COUNT(CASE WHEN bowler_wicket IS NULL THEN 1 END) + COUNT(CASE WHEN match_date IS NULL THEN 1 END) + COUNT(CASE WHEN season IS NULL THEN 1 END) + COUNT(CASE WHEN striker IS NULL THEN 1 END) + COUNT(CASE WHEN non_striker IS NULL THEN 1 END) + COUNT(CASE WHEN bowler IS NULL THEN 1 END) + COUNT(CASE WHEN player_out IS NULL THEN 1 END) + COUNT(CASE WHEN fielders IS NULL THEN 1 END) + COUNT(CASE WHEN striker_match_sk IS NULL THEN 1 END) + COUNT(CASE WHEN strikersk IS NULL THEN 1 END) + COUNT(CASE WHEN nonstriker_match_sk IS NULL THEN 1 END) + COUNT(CASE WHEN nonstriker_sk IS NULL THEN 1 END) + COUNT(CASE WHEN fielder_match_sk IS NULL THEN 1 END) + COUNT(CASE WHEN fielder_sk IS NULL THEN 1 END) + COUNT(CASE WHEN bowler_match_sk IS NULL THEN 1 END) + COUNT(CASE WHEN bowler_sk IS NULL THEN 1 END) + COUNT(CASE WHEN playerout_match_sk IS NULL THEN 1 END) + COUNT(CASE WHEN battingteam_sk IS NULL THEN 1 END) + COUNT(CASE WHEN bowlingteam_sk IS NULL THEN 1 END) + COUNT(CASE WHEN keeper_catch IS NULL THEN 1 END) + COUNT(CASE WHEN player_out_sk IS NULL THEN 1 END) + COUNT(CASE WHEN matchdatesk IS NULL THEN 1 END) AS BIGINT) AS missing_cells,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ball_by_ball)) AS duplicate_rows
FROM ball_by_ball
