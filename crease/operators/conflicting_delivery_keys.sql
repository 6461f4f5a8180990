-- Delivery keys found in two or more distinct whole rows.
WITH versions AS (
    SELECT *, COUNT(*) AS copies FROM ball_by_ball GROUP BY ALL
)
SELECT match_id, innings_no, over_id, ball_id,
       COUNT(*) AS versions,
       CAST(SUM(copies) AS BIGINT) AS copies,
       COALESCE(list_sort(list(DISTINCT runs_scored) FILTER (WHERE runs_scored IS NOT NULL)), []) AS runs_values
FROM versions
GROUP BY match_id, innings_no, over_id, ball_id
HAVING COUNT(*) >= 2
