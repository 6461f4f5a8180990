-- Chance of batting on past each score at which the striker was out, by the product-limit estimate.
WITH innings AS (
    SELECT striker, match_id, innings_no, CAST(SUM(COALESCE(runs_scored, 0)) AS BIGINT) AS score
    FROM ball_by_ball WHERE striker IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT i.*, EXISTS (
        SELECT 1 FROM ball_by_ball b
        WHERE b.match_id = i.match_id AND b.innings_no = i.innings_no AND b.player_out = i.striker
    ) AS out
    FROM innings i
),
steps AS (
    SELECT striker, score, COUNT(*) AS dismissals,
        (SELECT COUNT(*) FROM judged k WHERE k.striker = j.striker AND k.score >= j.score) AS at_risk
    FROM judged j WHERE out GROUP BY striker, score
)
SELECT striker, score, at_risk, dismissals, (
    SELECT PRODUCT(1 - e.dismissals / e.at_risk) FROM steps e WHERE e.striker = s.striker AND e.score <= s.score
) AS survival
FROM steps s
