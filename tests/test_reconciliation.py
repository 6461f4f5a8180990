"""The reconciliation of the batting report against a row-by-row count, and a case worked by hand."""

from __future__ import annotations

import pytest

from crease.plans.reconciliation import explain_runs, reconcile_batting_report
from crease.reference_sql import sql_text
from tests.oracle import assert_same_result


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_equals_a_row_by_row_count(spark, request, tmp_path, folder):
    source_dir = request.getfixturevalue(folder)
    found = reconcile_batting_report(spark, source_dir, str(tmp_path))
    assert_same_result(found, source_dir, sql_text("report_reconciliation"))
    for r in found.collect():
        assert r.reported_runs == r.delivered_runs - r.no_match_runs - r.no_roster_runs - r.no_player_runs + r.repeated_runs


def test_each_run_has_the_first_reason_that_applies(spark):
    balls = [(1, 2008, 7, 4), (1, 2008, 7, None), (1, 2008, 8, 6), (1, 2008, 9, 1), (1, 2008, None, 2), (2, 2008, 7, 3), (1, 2009, 7, 5)]
    deliveries = spark.createDataFrame(balls, "match_id long, season int, striker long, runs_scored int")
    matches = spark.createDataFrame([(1, 2008), (1, 2008)], "match_id long, season_year int")
    places = [(1, 2008, 7, 1), (1, 2008, 8, -1), (1, 2008, 9, 2), (2, 2008, 7, 3)]
    roster = spark.createDataFrame(places, "match_id long, season_year int, player_id long, player_match_sk long")
    players = spark.createDataFrame([(7,), (8,)], "player_id long")
    report = spark.createDataFrame([(2008, 8), (2010, 1)], "season_year int, total_runs long")
    found = explain_runs(deliveries, matches, roster, players, report)
    assert {tuple(r) for r in found.collect()} == {(2008, 16, 8, 3, 8, 1, 4), (2009, 5, 0, 5, 0, 0, 0)}
    assert explain_runs(deliveries.limit(0), matches, roster, players, report).count() == 0
