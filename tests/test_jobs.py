"""Storing jobs: reference SQL for their read-back counts, and storage behaviour - reruns converge,
other seasons stay, a refused load leaves reports alone, a backfill resumes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from crease import queries
from crease.operators import cleaning
from crease.plans import jobs, maintenance
from crease.reference_sql import sql_text
from crease.sources.raw import read_raw
from crease.sources.tables import read_table, write_table
from tests.oracle import assert_same_result

JOBS = ["land_raw_tables", "process_season", "publish_reports", "refresh_season", "quarantine_bad_dates"]


def test_backfill_seasons(spark, sf_tiny):
    df = queries.backfill_seasons(spark, sf_tiny)
    assert_same_result(df, sf_tiny, sql_text("backfill_seasons"))


def _root() -> str:
    return tempfile.mkdtemp(prefix="crease-jobs-")


def _snapshot(spark, root):
    """Every stored processed table and report, as sorted rows."""
    tables = jobs.processed_tables(spark, root)
    out = {name: sorted(map(tuple, df.collect()), key=repr) for name, df in tables.items()}
    for report in jobs.REPORTS:
        df = read_table(spark, jobs.zone_path(root, jobs.PRESENTATION, report.table_name), report.schema)
        out[report.table_name] = sorted(map(tuple, df.collect()), key=repr)
    return out


def test_rerun_converges_and_other_seasons_stay(spark, sf_tiny):
    root = _root()
    jobs.refresh_season(spark, sf_tiny, root, 2009)
    jobs.refresh_season(spark, sf_tiny, root, 2010)
    first = _snapshot(spark, root)
    jobs.refresh_season(spark, sf_tiny, root, 2010)
    assert _snapshot(spark, root) == first
    seasons = {r.season_year for r in read_table(spark, jobs.zone_path(root, "processed", "matches")).collect()}
    assert seasons == {2009, 2010}
    report_seasons = {
        r.season_year
        for r in read_table(spark, jobs.zone_path(root, "presentation", "report3")).select("season_year").collect()
    }
    assert report_seasons == {2009, 2010}


def test_refused_load_leaves_reports_untouched(spark, sf_tiny):
    root = _root()
    jobs.refresh_season(spark, sf_tiny, root, 2011)
    before = _snapshot(spark, root)
    with pytest.raises(ValueError):
        jobs.refresh_season(spark, sf_tiny, root, 1999)
    assert _snapshot(spark, root) == before


def test_empty_season_content_clears_only_that_season(spark):
    root = _root()
    path = f"{root}/t"
    df = spark.createDataFrame([(1, 2008), (2, 2008), (3, 2009)], "v int, season_year int")
    write_table(df, path, "season_year", seasons=[2008, 2009])
    write_table(df.where("v < 0"), path, "season_year", seasons=[2008])
    rows = read_table(spark, path, df.schema).collect()
    assert [(r.v, r.season_year) for r in rows] == [(3, 2009)]
    assert read_table(spark, path, df.schema, "season_year", 2008).count() == 0


def test_several_seasons_are_replaced_without_counting_their_rows(spark, monkeypatch):
    path = f"{_root()}/t"
    df = spark.createDataFrame([(1, 2008), (2, 2008), (3, 2009), (4, 2010)], "v int, season_year int")

    def observe(*_args):
        raise AssertionError("every row would be counted on its way to the writer")

    monkeypatch.setattr(type(df), "observe", observe)
    write_table(df, path, "season_year", seasons=[2008, 2009, 2010, 2011])
    for _ in range(2):
        write_table(df.where("v = 1"), path, "season_year", seasons=[2008, 2009, 2011])
        rows = read_table(spark, path, df.schema).collect()
        assert sorted((r.v, r.season_year) for r in rows) == [(1, 2008), (4, 2010)]
        assert read_table(spark, path, df.schema, "season_year", 2011).count() == 0


def test_backfill_resumes_without_redoing_finished_seasons(spark, sf_tiny):
    root = _root()
    jobs.refresh_season(spark, sf_tiny, root, 2008)
    jobs.mark_finished(spark, root, 2008)
    # A stale row in a finished season's report shows that the season is not recomputed.
    report1 = jobs.zone_path(root, jobs.PRESENTATION, "report1")
    stale_rows = read_table(spark, report1, jobs.REPORTS[0].schema).limit(1).collect()
    stale = spark.createDataFrame(stale_rows, jobs.REPORTS[0].schema)
    write_table(stale, report1, "season_year", seasons=[2008])
    result = jobs.backfill_seasons(spark, sf_tiny, root)
    counts = {(r.season_year, r.table_name): r.row_count for r in result.collect()}
    assert counts[(2008, "report1")] == 1
    assert jobs.finished_seasons(spark, root) == set(range(2008, 2018))
    clean = queries.backfill_seasons(spark, sf_tiny)
    clean_counts = {(r.season_year, r.table_name): r.row_count for r in clean.collect()}
    assert {k: v for k, v in counts.items() if k[0] != 2008} == {k: v for k, v in clean_counts.items() if k[0] != 2008}


def test_upsert_keeps_one_row_per_match(spark, odd_dir):
    root, raw = _root(), read_raw(spark, odd_dir, "match_details")
    stored = cleaning.clean_matches_all_seasons(raw)
    write_table(stored, jobs.zone_path(root, jobs.PROCESSED, "matches"), "season_year", replace="table")
    out = maintenance.upsert_matches(spark, root, raw, f"{root}/_staging")
    assert out.count() == raw.select("match_id").distinct().count()
    assert out.select("match_id").distinct().count() == out.count()


def test_upsert_replaces_a_match_and_moves_it_between_seasons(spark, sf_tiny):
    root = _root()
    raw = read_raw(spark, sf_tiny, "match_details")
    path = jobs.zone_path(root, jobs.PROCESSED, "matches")
    from crease.operators.cleaning import clean_matches_all_seasons

    write_table(clean_matches_all_seasons(raw), path, "season_year", replace="table")
    one = raw.where(F.col("season_year") == 2008).limit(1).collect()[0]
    moved = spark.createDataFrame([one], raw.schema).withColumn("season_year", F.lit(2009)).withColumn(
        "venue_name", F.lit("New Ground")
    )
    maintenance.upsert_matches(spark, root, moved, f"{root}/_staging")
    stored = read_table(spark, path, raw.schema)
    rows = stored.where(F.col("match_id") == one.match_id).collect()
    assert [(r.season_year, r.venue_name) for r in rows] == [(2009, "New Ground")]
    assert stored.count() == raw.count() - raw.where(F.col("match_id") == one.match_id).count() + 1


def test_upsert_completes_a_merge_that_stopped_while_storing(spark, sf_tiny, monkeypatch):
    from crease.operators.cleaning import clean_matches_all_seasons

    root = _root()
    raw = read_raw(spark, sf_tiny, "match_details").dropDuplicates(["match_id"])
    path = jobs.zone_path(root, jobs.PROCESSED, "matches")
    write_table(clean_matches_all_seasons(raw), path, "season_year", replace="table")
    one = spark.createDataFrame(raw.where("season_year = 2008").limit(1).collect(), raw.schema)

    def stop_half_way(df, target, *args, **options):
        if target == path:
            write_table(df.limit(0), target, *args, **options)
            raise OSError("storage went away")
        write_table(df, target, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(maintenance, "write_table", stop_half_way)
        with pytest.raises(OSError):
            maintenance.upsert_matches(spark, root, one, f"{root}/_staging")
    assert read_table(spark, path, raw.schema).where("season_year = 2008").count() == 0
    maintenance.upsert_matches(spark, root, one, f"{root}/_staging")
    assert read_table(spark, path, raw.schema).count() == raw.count()
