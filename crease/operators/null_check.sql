-- Null-like values (NULL, or text 'null', 'n/a' or empty in any case) per roster column.
SELECT
    COUNT(CASE WHEN (player_match_sk IS NULL OR lower(CAST(player_match_sk AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_match_sk_count,
    COUNT(CASE WHEN (playermatch_key IS NULL OR lower(CAST(playermatch_key AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS playermatch_key_count,
    COUNT(CASE WHEN (match_id IS NULL OR lower(CAST(match_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS match_id_count,
    COUNT(CASE WHEN (player_id IS NULL OR lower(CAST(player_id AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_id_count,
    COUNT(CASE WHEN (player_name IS NULL OR lower(CAST(player_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_name_count,
    COUNT(CASE WHEN (dob IS NULL OR lower(CAST(dob AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS dob_count,
    COUNT(CASE WHEN (batting_hand IS NULL OR lower(CAST(batting_hand AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS batting_hand_count,
    COUNT(CASE WHEN (bowling_skill IS NULL OR lower(CAST(bowling_skill AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowling_skill_count,
    COUNT(CASE WHEN (country_name IS NULL OR lower(CAST(country_name AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS country_name_count,
    COUNT(CASE WHEN (role_desc IS NULL OR lower(CAST(role_desc AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS role_desc_count,
    COUNT(CASE WHEN (player_team IS NULL OR lower(CAST(player_team AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_team_count,
    COUNT(CASE WHEN (opposit_team IS NULL OR lower(CAST(opposit_team AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS opposit_team_count,
    COUNT(CASE WHEN (season_year IS NULL OR lower(CAST(season_year AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS season_year_count,
    COUNT(CASE WHEN (is_manofthematch IS NULL OR lower(CAST(is_manofthematch AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS is_manofthematch_count,
    COUNT(CASE WHEN (age_as_on_match IS NULL OR lower(CAST(age_as_on_match AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS age_as_on_match_count,
    COUNT(CASE WHEN (isplayers_team_won IS NULL OR lower(CAST(isplayers_team_won AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS isplayers_team_won_count,
    COUNT(CASE WHEN (batting_status IS NULL OR lower(CAST(batting_status AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS batting_status_count,
    COUNT(CASE WHEN (bowling_status IS NULL OR lower(CAST(bowling_status AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS bowling_status_count,
    COUNT(CASE WHEN (player_captain IS NULL OR lower(CAST(player_captain AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_captain_count,
    COUNT(CASE WHEN (opposit_captain IS NULL OR lower(CAST(opposit_captain AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS opposit_captain_count,
    COUNT(CASE WHEN (player_keeper IS NULL OR lower(CAST(player_keeper AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS player_keeper_count,
    COUNT(CASE WHEN (opposit_keeper IS NULL OR lower(CAST(opposit_keeper AS VARCHAR)) IN ('null', '', 'n/a')) THEN 1 END) AS opposit_keeper_count
FROM player_match
