-- Player names held by two or more distinct player ids.
SELECT player_name, COUNT(DISTINCT player_id) AS player_count, list_sort(list(DISTINCT player_id)) AS player_ids
FROM player
WHERE player_name IS NOT NULL
GROUP BY player_name
HAVING COUNT(DISTINCT player_id) >= 2
