-- One season of the roster without placeholder rows, with the player fixes applied.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(dob, '[0-9]+/[0-9]+/[0-9]{4}')
         THEN strftime(try_strptime(dob, '%m/%d/%Y'), '%d-%m-%Y') END AS dob,
    replace(batting_hand, chr(65533), '') AS batting_hand,
    replace(bowling_skill, chr(65533), '') AS bowling_skill
)
FROM player_match
WHERE season_year = {season} AND player_match_sk <> -1
