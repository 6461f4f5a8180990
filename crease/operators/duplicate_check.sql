-- Rows against distinct whole rows of the deliveries.
WITH c AS (
    SELECT (SELECT COUNT(*) FROM ball_by_ball) AS row_count,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ball_by_ball)) AS distinct_count
)
SELECT row_count, distinct_count,
       CASE WHEN distinct_count < row_count THEN 'Duplicates Found' ELSE 'No Duplicates Found' END AS verdict
FROM c
