"""Recorded results against the innings totals, on small hand-built matches."""

from __future__ import annotations

from crease.operators.integrity import match_result_consistency
from crease.sources.schemas import BALL_BY_BALL_SCHEMA, MATCH_SCHEMA, TEAM_SCHEMA


def _delivery(match_id, innings, team, runs, out=None, ball=1):
    row = {f.name: None for f in BALL_BY_BALL_SCHEMA.fields}
    row.update(match_id=match_id, innings_no=innings, over_id=1, ball_id=ball, season=2008,
               team_batting=team, runs_scored=runs, extra_runs=0, player_out=out)
    return row


def _match(match_id, winner, win_type, margin):
    row = {f.name: None for f in MATCH_SCHEMA.fields}
    row.update(match_id=match_id, match_sk=match_id, season_year=2008, team1="Reds", team2="Blues",
               match_winner=winner, win_type=win_type, win_margin=margin)
    return row


def test_statuses(spark):
    teams = spark.createDataFrame([(0, 1, "Reds"), (1, 2, "Blues")], TEAM_SCHEMA)
    deliveries = spark.createDataFrame(
        [
            # 1: Reds (as id text) 10, Blues 4 -> Reds by 6 runs, as recorded
            _delivery(1, 1, "1", 6), _delivery(1, 1, "Reds", 4, ball=2), _delivery(1, 2, "2", 4, out=9),
            # 2: Reds 5, Blues 8 with one wicket -> Blues by 9 wickets; recorded 8
            _delivery(2, 1, "1", 5), _delivery(2, 2, "2", 8, out=7),
            # 3: Reds 5, Blues 8 -> Blues, but Reds recorded
            _delivery(3, 1, "1", 5), _delivery(3, 2, "2", 8),
            # 4: equal totals
            _delivery(4, 1, "1", 5), _delivery(4, 2, "2", 5),
            # 5: no result recorded
            _delivery(5, 1, "1", 5),
        ],
        BALL_BY_BALL_SCHEMA,
    )
    matches = spark.createDataFrame(
        [
            _match(1, "REDS", "runs", 6), _match(1, "REDS", "runs", 6),
            _match(2, "Blues", "wickets", 8),
            _match(3, "Reds", "runs", 3),
            _match(4, "Reds", "Tie", None),
            _match(5, None, "NO Result", None),
            _match(6, "Reds", "runs", 1),
        ],
        MATCH_SCHEMA,
    )
    rows = {r.match_id: r for r in match_result_consistency(deliveries, matches, teams).collect()}
    assert {k: r.status for k, r in rows.items()} == {
        1: "consistent", 2: "margin_mismatch", 3: "winner_mismatch", 4: "tie", 5: "no_result", 6: "no_deliveries"
    }
    assert (rows[1].innings1_team, rows[1].innings1_runs, rows[1].computed_margin) == ("Reds", 10, 6)
    assert (rows[2].computed_winner, rows[2].computed_win_type, rows[2].computed_margin) == ("Blues", "wickets", 9)


def test_repeats_count_once_and_corrections_leave_doubt(spark):
    teams = spark.createDataFrame([(0, 1, "Reds"), (1, 2, "Blues")], TEAM_SCHEMA)
    deliveries = spark.createDataFrame(
        [
            # 1: the six arrives twice; Reds 6, Blues 4 -> by 2 runs, as recorded
            _delivery(1, 1, "1", 6), _delivery(1, 1, "1", 6), _delivery(1, 2, "2", 4),
            # 2: a corrected ball, 1 or 3 runs; recorded by 1 run, which the larger value does not give
            _delivery(2, 1, "1", 1), _delivery(2, 1, "1", 3), _delivery(2, 2, "2", 0),
            # 3: unknown runs
            _delivery(3, 1, "1", None), _delivery(3, 2, "2", 2),
            # 4: a dismissal on one of two versions of a ball only
            _delivery(4, 1, "1", 1), _delivery(4, 2, "2", 2, out=7), _delivery(4, 2, "2", 2),
        ],
        BALL_BY_BALL_SCHEMA,
    )
    matches = spark.createDataFrame(
        [_match(1, "Reds", "runs", 2), _match(2, "Reds", "runs", 1), _match(3, "Reds", "runs", 2), _match(4, "Blues", "wickets", 10)],
        MATCH_SCHEMA,
    )
    rows = {r.match_id: r.status for r in match_result_consistency(deliveries, matches, teams).collect()}
    assert rows == {1: "consistent", 2: "uncertain", 3: "uncertain", 4: "uncertain"}
