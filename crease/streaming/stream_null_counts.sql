-- Null-like values per delivery column once every delivery has arrived.
SELECT
    COUNT(CASE WHEN (match_id IS NULL OR lower(CAST(match_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS match_id_count,
    COUNT(CASE WHEN (over_id IS NULL OR lower(CAST(over_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS over_id_count,
    COUNT(CASE WHEN (ball_id IS NULL OR lower(CAST(ball_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS ball_id_count,
    COUNT(CASE WHEN (innings_no IS NULL OR lower(CAST(innings_no AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS innings_no_count,
    COUNT(CASE WHEN (team_batting IS NULL OR lower(CAST(team_batting AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS team_batting_count,
    COUNT(CASE WHEN (team_bowling IS NULL OR lower(CAST(team_bowling AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS team_bowling_count,
    COUNT(CASE WHEN (striker_batting_position IS NULL OR lower(CAST(striker_batting_position AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS striker_batting_position_count,
    COUNT(CASE WHEN (extra_type IS NULL OR lower(CAST(extra_type AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS extra_type_count,
    COUNT(CASE WHEN (runs_scored IS NULL OR lower(CAST(runs_scored AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS runs_scored_count,
    COUNT(CASE WHEN (extra_runs IS NULL OR lower(CAST(extra_runs AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS extra_runs_count,
    COUNT(CASE WHEN (wides IS NULL OR lower(CAST(wides AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS wides_count,
    COUNT(CASE WHEN (legbyes IS NULL OR lower(CAST(legbyes AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS legbyes_count,
    COUNT(CASE WHEN (byes IS NULL OR lower(CAST(byes AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS byes_count,
    COUNT(CASE WHEN (noballs IS NULL OR lower(CAST(noballs AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS noballs_count,
    COUNT(CASE WHEN (penalty IS NULL OR lower(CAST(penalty AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS penalty_count,
    COUNT(CASE WHEN (bowler_extras IS NULL OR lower(CAST(bowler_extras AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowler_extras_count,
    COUNT(CASE WHEN (out_type IS NULL OR lower(CAST(out_type AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS out_type_count,
    COUNT(CASE WHEN (caught IS NULL OR lower(CAST(caught AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS caught_count,
    COUNT(CASE WHEN (bowled IS NULL OR lower(CAST(bowled AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowled_count,
    COUNT(CASE WHEN (run_out IS NULL OR lower(CAST(run_out AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS run_out_count,
    COUNT(CASE WHEN (lbw IS NULL OR lower(CAST(lbw AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS lbw_count,
    COUNT(CASE WHEN (retired_hurt IS NULL OR lower(CAST(retired_hurt AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS retired_hurt_count,
    COUNT(CASE WHEN (stumped IS NULL OR lower(CAST(stumped AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS stumped_count,
    COUNT(CASE WHEN (caught_and_bowled IS NULL OR lower(CAST(caught_and_bowled AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS caught_and_bowled_count,
    COUNT(CASE WHEN (hit_wicket IS NULL OR lower(CAST(hit_wicket AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS hit_wicket_count,
    COUNT(CASE WHEN (obstructingfeild IS NULL OR lower(CAST(obstructingfeild AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS obstructingfeild_count,
    COUNT(CASE WHEN (bowler_wicket IS NULL OR lower(CAST(bowler_wicket AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowler_wicket_count,
    COUNT(CASE WHEN (match_date IS NULL OR lower(CAST(match_date AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS match_date_count,
    COUNT(CASE WHEN (season IS NULL OR lower(CAST(season AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS season_count,
    COUNT(CASE WHEN (striker IS NULL OR lower(CAST(striker AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS striker_count,
    COUNT(CASE WHEN (non_striker IS NULL OR lower(CAST(non_striker AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS non_striker_count,
    COUNT(CASE WHEN (bowler IS NULL OR lower(CAST(bowler AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowler_count,
    COUNT(CASE WHEN (player_out IS NULL OR lower(CAST(player_out AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_out_count,
    COUNT(CASE WHEN (fielders IS NULL OR lower(CAST(fielders AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS fielders_count,
    COUNT(CASE WHEN (striker_match_sk IS NULL OR lower(CAST(striker_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS striker_match_sk_count,
    COUNT(CASE WHEN (strikersk IS NULL OR lower(CAST(strikersk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS strikersk_count,
    COUNT(CASE WHEN (nonstriker_match_sk IS NULL OR lower(CAST(nonstriker_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS nonstriker_match_sk_count,
    COUNT(CASE WHEN (nonstriker_sk IS NULL OR lower(CAST(nonstriker_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS nonstriker_sk_count,
    COUNT(CASE WHEN (fielder_match_sk IS NULL OR lower(CAST(fielder_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS fielder_match_sk_count,
    COUNT(CASE WHEN (fielder_sk IS NULL OR lower(CAST(fielder_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS fielder_sk_count,
    COUNT(CASE WHEN (bowler_match_sk IS NULL OR lower(CAST(bowler_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowler_match_sk_count,
    COUNT(CASE WHEN (bowler_sk IS NULL OR lower(CAST(bowler_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowler_sk_count,
    COUNT(CASE WHEN (playerout_match_sk IS NULL OR lower(CAST(playerout_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS playerout_match_sk_count,
    COUNT(CASE WHEN (battingteam_sk IS NULL OR lower(CAST(battingteam_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS battingteam_sk_count,
    COUNT(CASE WHEN (bowlingteam_sk IS NULL OR lower(CAST(bowlingteam_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowlingteam_sk_count,
    COUNT(CASE WHEN (keeper_catch IS NULL OR lower(CAST(keeper_catch AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS keeper_catch_count,
    COUNT(CASE WHEN (player_out_sk IS NULL OR lower(CAST(player_out_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_out_sk_count,
    COUNT(CASE WHEN (matchdatesk IS NULL OR lower(CAST(matchdatesk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS matchdatesk_count
FROM ball_by_ball
