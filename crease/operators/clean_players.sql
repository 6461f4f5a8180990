-- Players with birth dates as day-first text and U+FFFD removed from both styles.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(dob, '[0-9]+/[0-9]+/[0-9]{4}')
         THEN strftime(try_strptime(dob, '%m/%d/%Y'), '%d-%m-%Y') END AS dob,
    replace(batting_hand, chr(65533), '') AS batting_hand,
    replace(bowling_skill, chr(65533), '') AS bowling_skill
)
FROM player
