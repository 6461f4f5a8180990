-- League table per season with points (2 per win, 1 per no result) and net run rate.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
m AS (
    SELECT DISTINCT * REPLACE (CASE WHEN upper(trim(match_winner)) = upper(trim(team1)) THEN team1
                                    WHEN upper(trim(match_winner)) = upper(trim(team2)) THEN team2
                                    ELSE match_winner END AS match_winner)
    FROM match_details
),
entries AS (
    SELECT season_year, team1 AS team, match_winner FROM m
    UNION ALL
    SELECT season_year, team2 AS team, match_winner FROM m
),
standings AS (
    SELECT season_year, team, COUNT(*) AS played,
           COUNT(CASE WHEN match_winner = team THEN 1 END) AS won,
           COUNT(CASE WHEN match_winner IS NULL THEN 1 END) AS no_result
    FROM entries GROUP BY season_year, team
),
refs AS (
    SELECT match_id, innings_no, 'bat' AS side, team_batting AS ref, COUNT(*) AS n FROM balls GROUP BY ALL
    UNION ALL
    SELECT match_id, innings_no, 'bowl', team_bowling, COUNT(*) FROM balls GROUP BY ALL
),
resolved AS (
    SELECT match_id, innings_no, side,
           COALESCE((SELECT MIN(t.team_name) FROM team t WHERE CAST(t.team_id AS VARCHAR) = refs.ref),
                    (SELECT MIN(t.team_name) FROM team t WHERE t.team_name = refs.ref),
                    refs.ref) AS team,
           n
    FROM refs
),
side_team AS (
    SELECT match_id, innings_no, side, team FROM (
        SELECT match_id, innings_no, side, team,
               row_number() OVER (PARTITION BY match_id, innings_no, side
                                  ORDER BY SUM(n) DESC, team DESC NULLS LAST) AS r
        FROM resolved GROUP BY match_id, innings_no, side, team)
    WHERE r = 1
),
innings AS (
    SELECT match_id, innings_no,
           SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS runs,
           COUNT(CASE WHEN extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs') THEN 1 END) AS balls
    FROM balls GROUP BY match_id, innings_no
),
joined AS (
    SELECT s.season_year, i.runs, i.balls, b.team AS batting, w.team AS bowling
    FROM innings i
    JOIN side_team b ON b.match_id = i.match_id AND b.innings_no = i.innings_no AND b.side = 'bat'
    JOIN side_team w ON w.match_id = i.match_id AND w.innings_no = i.innings_no AND w.side = 'bowl'
    JOIN (SELECT DISTINCT match_id, season_year FROM match_details) s ON s.match_id = i.match_id
),
scored AS (SELECT season_year, batting AS team, SUM(runs) AS rf, SUM(balls) AS bf FROM joined GROUP BY ALL),
conceded AS (SELECT season_year, bowling AS team, SUM(runs) AS ra, SUM(balls) AS bb FROM joined GROUP BY ALL)
SELECT st.season_year, st.team, st.played, st.won, st.played - st.won - st.no_result AS lost, st.no_result,
       st.won * 2 + st.no_result AS points,
       round(CASE WHEN sc.bf > 0 THEN sc.rf * 6.0 / sc.bf END - CASE WHEN co.bb > 0 THEN co.ra * 6.0 / co.bb END, 3)
           AS net_run_rate
FROM standings st
LEFT JOIN scored sc ON sc.season_year = st.season_year AND sc.team = st.team
LEFT JOIN conceded co ON co.season_year = st.season_year AND co.team = st.team
