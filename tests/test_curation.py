"""Curated tables and season drift, on the small tables and on hand-made rows."""

from __future__ import annotations

from datetime import date

import pytest

from crease import queries
from crease.operators.drift import season_drift
from crease.plans.curation import DISMISSAL_FLAGS, curate_deliveries
from crease.sources.raw import read_raw


def test_curated_deliveries_keep_every_row(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "ball_by_ball")
    out = queries.curate_league_tables(spark, odd_dir)
    assert out.columns == [c for c in raw.columns if c not in DISMISSAL_FLAGS]
    assert out.count() == raw.count()


def test_team_references_and_dates(spark):
    rows = [("1", "Blues", "4/8/2008"), ("Reds", "reds", "2/30/2008"), (None, "7", "2008-04-08")]
    deliveries = spark.createDataFrame(rows, "team_batting string, team_bowling string, match_date string")
    teams = spark.createDataFrame([(1, "Reds"), (3, "Blues"), (2, "Blues")], "team_id long, team_name string")
    found = {tuple(r) for r in curate_deliveries(deliveries, teams).collect()}
    assert found == {(1, 2, date(2008, 4, 8)), (1, None, None), (None, None, None)}


def test_drift_between_seasons(spark):
    rows = [(2008, "a"), (2008, "b"), (2010, "a"), (2010, None), (2010, "c"), (2010, "c")]
    df = spark.createDataFrame(rows, "season int, kind string")
    for table in (df, df.union(df)):
        (row,) = season_drift(table, "season").collect()
        assert (row.season, row.attribute, row.previous_season, row.new_values, row.gone_values) == (2010, "kind", 2008, 1, 1)
        assert (row.drift, row.missing_share, row.previous_missing_share) == pytest.approx((0.75, 0.25, 0.0))
