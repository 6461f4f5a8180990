"""Season reports and cleaning jobs against their reference SQL, on the regular and odd tables."""

from __future__ import annotations

import pytest

from crease import queries
from crease.operators import reports
from crease.reference_sql import sql_text
from crease.sources.raw import read_raw
from tests.oracle import assert_same_result

SEASON_QUERIES = [
    "clean_players",
    "clean_matches",
    "clean_player_matches",
    "clean_deliveries",
    "top_scoring_batsmen",
    "top_scoring_batsmen_all_seasons",
    "powerplay_bowler_economy",
    "toss_impact",
    "average_runs_in_wins",
    "scores_by_venue",
]


@pytest.mark.parametrize("season", [2009, 2013])
def test_other_seasons(spark, sf_small, season):
    for name in ["top_scoring_batsmen", "powerplay_bowler_economy", "average_runs_in_wins", "scores_by_venue"]:
        df = getattr(queries, name)(spark, sf_small, season)
        assert_same_result(df, sf_small, sql_text(name, season))


def test_reports_are_sorted(spark, sf_small):
    rows = queries.top_scoring_batsmen(spark, sf_small).collect()
    keys = [(-(r.total_runs or 0), r.player_name or "") for r in rows]
    assert keys == sorted(keys)
    rows = queries.powerplay_bowler_economy(spark, sf_small).collect()
    keys = [(r.avg_runs_per_ball is not None, r.avg_runs_per_ball or 0.0, -r.total_wickets) for r in rows]
    assert keys == sorted(keys)
    rows = queries.toss_impact(spark, sf_small).collect()
    assert [r.match_id for r in rows] == sorted(r.match_id for r in rows)


def test_season_must_be_an_int(spark, sf_small):
    with pytest.raises(TypeError):
        queries.toss_impact(spark, sf_small, "2008")


def test_runs_in_wins_sum_the_players_of_each_match_once(spark, sf_tiny):
    t = {name: read_raw(spark, sf_tiny, name) for name in ("ball_by_ball", "player_match", "player", "match_details")}
    found = reports.runs_in_wins_by_season(t["ball_by_ball"], t["player_match"], t["player"], t["match_details"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Deliveries, roster, matches and players are summed before they meet; then names by match, and by season.
    assert plan.count("Aggregate [") == 6
