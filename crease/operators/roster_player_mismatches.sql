-- Roster rows whose copied player attributes differ from the player list.
WITH p AS (SELECT DISTINCT * FROM player),
j AS (
    SELECT r.player_id,
           r.player_name IS DISTINCT FROM p.player_name AS player_name,
           r.dob IS DISTINCT FROM p.dob AS dob,
           r.batting_hand IS DISTINCT FROM p.batting_hand AS batting_hand,
           r.bowling_skill IS DISTINCT FROM p.bowling_skill AS bowling_skill,
           r.country_name IS DISTINCT FROM p.country_name AS country_name
    FROM player_match r JOIN p ON r.player_id = p.player_id
    WHERE r.player_match_sk <> -1
),
flags AS (
    SELECT player_id, attribute, differs
    FROM j UNPIVOT (differs FOR attribute IN (player_name, dob, batting_hand, bowling_skill, country_name))
)
SELECT attribute, COUNT(*) AS rows, COUNT(DISTINCT player_id) AS players
FROM flags WHERE differs
GROUP BY attribute
