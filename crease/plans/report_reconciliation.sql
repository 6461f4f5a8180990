-- Every delivery with the number of its partners in each joined table, and the report by a row-by-row join.
WITH counted AS (
    SELECT b.season,
           COALESCE(b.runs_scored, 0) AS runs,
           (SELECT COUNT(*) FROM match_details m WHERE m.match_id = b.match_id AND m.season_year = b.season) AS matches,
           (SELECT COUNT(*) FROM player_match pm
            WHERE pm.match_id = b.match_id AND pm.player_id = b.striker AND pm.season_year = b.season
              AND pm.player_match_sk <> -1) AS places,
           (SELECT COUNT(*) FROM player p WHERE p.player_id = b.striker) AS entries
    FROM ball_by_ball b
),
reported AS (
    SELECT b.season, SUM(b.runs_scored) AS runs
    FROM ball_by_ball b
    JOIN match_details m ON m.match_id = b.match_id AND m.season_year = b.season
    JOIN player_match pm ON pm.match_id = b.match_id AND pm.player_id = b.striker AND pm.season_year = b.season
    JOIN player p ON p.player_id = pm.player_id
    WHERE pm.player_match_sk <> -1
    GROUP BY b.season
)
SELECT c.season,
       CAST(SUM(c.runs) AS BIGINT) AS delivered_runs,
       CAST(COALESCE(MAX(r.runs), 0) AS BIGINT) AS reported_runs,
       CAST(SUM(CASE WHEN matches = 0 THEN c.runs ELSE 0 END) AS BIGINT) AS no_match_runs,
       CAST(SUM(CASE WHEN matches > 0 AND places = 0 THEN c.runs ELSE 0 END) AS BIGINT) AS no_roster_runs,
       CAST(SUM(CASE WHEN matches > 0 AND places > 0 AND entries = 0 THEN c.runs ELSE 0 END) AS BIGINT) AS no_player_runs,
       CAST(SUM(CASE WHEN matches * places * entries > 1 THEN c.runs * (matches * places * entries - 1) ELSE 0 END) AS BIGINT)
           AS repeated_runs
FROM counted c
LEFT JOIN reported r ON r.season = c.season
GROUP BY c.season
