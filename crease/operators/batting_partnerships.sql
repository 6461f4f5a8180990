-- Partnerships as maximal runs of consecutive deliveries with the same unordered pair of batters.
-- Rows tying on the whole ordering are collapsed first, so the order is total.
WITH steps AS (
    SELECT match_id, innings_no, over_id, ball_id, striker, non_striker,
           SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS runs,
           COUNT(*) AS deliveries
    FROM ball_by_ball
    GROUP BY match_id, innings_no, over_id, ball_id, striker, non_striker
),
paired AS (
    SELECT *,
           CASE WHEN striker IS NULL OR non_striker IS NULL THEN NULL ELSE least(striker, non_striker) END AS batter_a,
           CASE WHEN striker IS NULL THEN non_striker WHEN non_striker IS NULL THEN striker
                ELSE greatest(striker, non_striker) END AS batter_b
    FROM steps
),
flagged AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1
                  OR lag(batter_a) OVER w IS DISTINCT FROM batter_a
                  OR lag(batter_b) OVER w IS DISTINCT FROM batter_b THEN 1 ELSE 0 END AS starts
    FROM paired
    WINDOW w AS (PARTITION BY match_id, innings_no
                 ORDER BY over_id, ball_id, striker NULLS FIRST, non_striker NULLS FIRST)
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY match_id, innings_no
                                ORDER BY over_id, ball_id, striker NULLS FIRST, non_striker NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS partnership_no
    FROM flagged
)
SELECT match_id, innings_no, CAST(partnership_no AS INTEGER) AS partnership_no,
       MIN(batter_a) AS batter_a, MIN(batter_b) AS batter_b,
       CAST(SUM(runs) AS BIGINT) AS runs, CAST(SUM(deliveries) AS BIGINT) AS deliveries
FROM numbered
GROUP BY match_id, innings_no, partnership_no
