-- The ten most frequent values of every player column with counts and shares.
WITH counts AS (
    SELECT attribute, value, COUNT(*) AS n
    FROM (SELECT CAST(player_sk AS VARCHAR) AS player_sk, CAST(player_id AS VARCHAR) AS player_id, CAST(player_name AS VARCHAR) AS player_name, CAST(dob AS VARCHAR) AS dob, CAST(batting_hand AS VARCHAR) AS batting_hand, CAST(bowling_skill AS VARCHAR) AS bowling_skill, CAST(country_name AS VARCHAR) AS country_name FROM player) UNPIVOT INCLUDE NULLS (value FOR attribute IN (player_sk, player_id, player_name, dob, batting_hand, bowling_skill, country_name))
    GROUP BY attribute, value
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value ASC NULLS FIRST) AS r,
           SUM(n) OVER (PARTITION BY attribute) AS rows
    FROM counts
)
SELECT attribute, CAST(r AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS frequency, ((n) * 20000 + (rows)) // (2 * (rows)) / 100.0 AS pct
FROM ranked WHERE r <= 10
