-- Rows per season of every processed table and report after refreshing every season.
WITH seasons AS (SELECT DISTINCT season_year FROM match_details WHERE season_year IS NOT NULL),
r1 AS (
    SELECT m.season_year, p.player_name
    FROM ball_by_ball b
    JOIN match_details m ON b.match_id = m.match_id AND b.season = m.season_year
    JOIN player_match pm ON m.match_id = pm.match_id AND b.striker = pm.player_id AND pm.season_year = m.season_year
    JOIN player p ON p.player_id = pm.player_id
    WHERE pm.player_match_sk <> -1
    GROUP BY m.season_year, p.player_name
),
r2 AS (
    SELECT b.season AS season_year, p.player_name
    FROM ball_by_ball b
    JOIN player_match pm ON b.match_id = pm.match_id AND b.bowler = pm.player_id AND pm.season_year = b.season
    JOIN player p ON p.player_id = pm.player_id
    WHERE b.over_id <= 6 AND pm.player_match_sk <> -1
    GROUP BY b.season, p.player_name
),
r4 AS (
    SELECT b.season AS season_year, p.player_name
    FROM ball_by_ball b
    JOIN player_match pm ON b.match_id = pm.match_id AND b.striker = pm.player_id AND pm.season_year = b.season
    JOIN player p ON p.player_id = pm.player_id
    JOIN match_details m ON pm.match_id = m.match_id AND m.season_year = b.season
    WHERE pm.player_match_sk <> -1 AND m.match_winner = pm.player_team
    GROUP BY b.season, p.player_name
),
r5 AS (
    SELECT m.season_year, m.venue_name
    FROM ball_by_ball b JOIN match_details m ON b.match_id = m.match_id AND b.season = m.season_year
    GROUP BY m.season_year, m.venue_name
),
counts AS (
    SELECT s.season_year, 'processed' AS zone, 'teams' AS table_name, (SELECT COUNT(*) FROM team) AS row_count FROM seasons s
    UNION ALL SELECT s.season_year, 'processed', 'players', (SELECT COUNT(*) FROM player) FROM seasons s
    UNION ALL SELECT s.season_year, 'processed', 'matches', (SELECT COUNT(*) FROM match_details m WHERE m.season_year = s.season_year) FROM seasons s
    UNION ALL SELECT s.season_year, 'processed', 'player_matches', (SELECT COUNT(*) FROM player_match r WHERE r.season_year = s.season_year AND r.player_match_sk <> -1) FROM seasons s
    UNION ALL SELECT s.season_year, 'processed', 'deliveries', (SELECT COUNT(*) FROM ball_by_ball b WHERE b.season = s.season_year) FROM seasons s
    UNION ALL SELECT s.season_year, 'presentation', 'report1', (SELECT COUNT(*) FROM r1 WHERE r1.season_year = s.season_year) FROM seasons s
    UNION ALL SELECT s.season_year, 'presentation', 'report2', (SELECT COUNT(*) FROM r2 WHERE r2.season_year = s.season_year) FROM seasons s
    UNION ALL SELECT s.season_year, 'presentation', 'report3', (SELECT COUNT(*) FROM match_details m WHERE m.season_year = s.season_year AND m.toss_name IS NOT NULL) FROM seasons s
    UNION ALL SELECT s.season_year, 'presentation', 'report4', (SELECT COUNT(*) FROM r4 WHERE r4.season_year = s.season_year) FROM seasons s
    UNION ALL SELECT s.season_year, 'presentation', 'report5', (SELECT COUNT(*) FROM r5 WHERE r5.season_year = s.season_year) FROM seasons s
)
SELECT CAST(season_year AS INTEGER) AS season_year, zone, table_name, CAST(row_count AS BIGINT) AS row_count FROM counts
