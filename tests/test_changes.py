"""Refreshing only changed seasons: what counts as a change, restarts, and the tables that result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.plans import changes, jobs
from crease.sources.raw import read_raw_tables
from crease.sources.tables import partition_path
from tests.test_jobs import _root, _snapshot


def refreshed(spark, root, raw) -> set[int]:
    result = changes.refresh_changed_seasons(spark, "", root, raw_tables=raw).collect()
    return {r["season_year"] for r in result if r["refreshed"]}


def test_fingerprints_tell_rows_and_copies_but_not_their_order(spark):
    schema = "a string, b string, season int"
    of = lambda rows: changes.fingerprints(spark.createDataFrame(rows, schema), "season")
    base = of([("x", None, 1), ("y", "z", 1), ("y", "z", 2)])
    assert of([("y", "z", 2), ("y", "z", 1), ("x", None, 1)]) == base
    for other in ([(None, "x", 1), ("y", "z", 1)], [("x", None, 1), ("y", "z", 1), ("y", "z", 1)], [("x", "", 1), ("y", "z", 1)]):
        found = of([*other, ("y", "z", 2)])
        assert found[1] != base[1] and found[2] == base[2]


def test_only_changed_seasons_are_refreshed_and_the_result_equals_a_backfill(spark, sf_tiny, monkeypatch):
    root, clean, raw = _root(), _root(), read_raw_tables(spark, sf_tiny)
    corrected = F.when((F.col("season") == 2010) & (F.col("over_id") == 1), 6).otherwise(F.col("runs_scored"))
    earlier = raw | {
        "ball_by_ball": raw["ball_by_ball"].withColumn("runs_scored", corrected.cast("int")),
        "match_details": raw["match_details"].where("season_year != 2012").unionByName(
            raw["match_details"].where("season_year = 2011").withColumn("season_year", F.lit(1999))
        ),
    }
    assert refreshed(spark, root, earlier) == {1999, *range(2008, 2018)} - {2012}
    files = lambda season: set(spark.read.parquet(partition_path(jobs.zone_path(root, "processed", "deliveries"), "season", season)).inputFiles())
    before = {season: files(season) for season in (2009, 2010)}

    def stop(*_args, **_options):
        raise OSError("storage went away")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "store_reports", stop)
        with pytest.raises(OSError):
            refreshed(spark, root, raw)
    assert refreshed(spark, root, raw) == {2010, 2012}
    assert files(2009) == before[2009] and files(2010) != before[2010]
    assert refreshed(spark, root, raw) == set()
    jobs.backfill_seasons(spark, sf_tiny, clean)
    assert _snapshot(spark, root) == _snapshot(spark, clean)

    renamed = raw | {"team": raw["team"].withColumn("team_name", F.upper("team_name"))}
    assert refreshed(spark, root, renamed) == set()
    assert {r.team_name for r in jobs.processed_tables(spark, root)["teams"].collect()} == {r.team_name for r in renamed["team"].collect()}


def test_without_matches_nothing_is_stored(spark, sf_tiny):
    raw = {name: df.limit(0) for name, df in read_raw_tables(spark, sf_tiny).items()}
    result = changes.refresh_changed_seasons(spark, "", _root(), raw_tables=raw)
    assert result.columns == ["season_year", "refreshed", "match_rows", "roster_rows", "delivery_rows"] and result.count() == 0
