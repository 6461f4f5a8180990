"""Match statistics, league tables and integrity checks against their reference SQL."""

from __future__ import annotations

import pytest

from crease import queries
from crease.operators import integrity
from crease.reference_sql import sql_text
from tests.oracle import assert_same_result

NAMES = [
    "innings_totals",
    "batting_scorecard",
    "bowling_figures",
    "phase_scoring",
    "dismissal_types",
    "extras_conceded",
    "boundary_counts",
    "batter_vs_bowler",
    "career_batting",
    "wicketkeeper_dismissals",
    "batting_partnerships",
    "team_season_standings",
    "head_to_head",
    "toss_decision_summary",
    "player_of_match_awards",
    "captain_records",
    "namesake_players",
    "orphan_deliveries",
    "placeholder_roster_rows",
    "roster_player_mismatches",
    "conflicting_delivery_keys",
    "venue_name_variants",
    "team_reference_mapping",
    "season_points_table",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    df = getattr(queries, name)(spark, source_dir)
    assert_same_result(df, source_dir, sql_text(name))


def test_winner_in_another_case_gets_its_points(spark, sf_small):
    from pyspark.sql import functions as F

    from crease.operators.league import season_points_table

    read = lambda name: spark.read.parquet(f"{sf_small}/{name}.parquet")
    shouted = read("match_details").withColumn("match_winner", F.concat(F.upper("match_winner"), F.lit(" ")))
    tables = [season_points_table(read("ball_by_ball"), m, read("team")).collect() for m in (read("match_details"), shouted)]
    assert tables[0] == tables[1] and sum(r.won for r in tables[0]) > 0


def test_placeholders_are_compared_with_the_rows_they_may_shadow_only(spark):
    rows = [(-1, 1, 7, 2008), (-1, 1, 8, 2008), (3, 1, 7, 2008), (3, 1, 7, 2008), (4, 2, 8, 2008), (None, 1, 8, 2008), (-1, None, 7, 2009), (5, None, 7, 2009)]
    found = integrity.placeholder_roster_rows(spark.createDataFrame(rows, "player_match_sk long, match_id long, player_id long, season_year int"))
    assert {tuple(r) for r in found.collect()} == {(2008, 2, 1), (2009, 1, 0)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
