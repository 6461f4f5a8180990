"""Physical plans: filters and column pruning reach the scans, partitions are pruned, profiles
scan once, deliveries are reduced before they are shuffled, and no Python runs on executors."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from crease import queries
from crease.plans import jobs
from crease.sources.raw import read_raw


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scan_blocks(plan: str, table: str) -> list[str]:
    """The formatted-plan detail blocks of the scans of ``table``."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}" in b]


def _read_schema_width(block: str) -> int:
    schema = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
    return len(re.findall(r"[A-Za-z_]+:", schema))


@pytest.mark.parametrize(
    "name",
    ["top_scoring_batsmen", "powerplay_bowler_economy", "average_runs_in_wins", "scores_by_venue"],
)
def test_season_filter_and_columns_reach_the_delivery_scan(spark, sf_small, name):
    plan = plan_of(getattr(queries, name)(spark, sf_small))
    scans = _scan_blocks(plan, "ball_by_ball.parquet")
    assert scans, plan
    for block in scans:
        assert re.search(r"PushedFilters: \[.*EqualTo\(season,2008\)", block), block
        assert _read_schema_width(block) <= 6, block


def test_deliveries_are_reduced_before_any_join(spark, sf_small):
    plan = plan_of(queries.top_scoring_batsmen(spark, sf_small))
    first_exchange = plan.index("Exchange")
    assert "HashAggregate" in plan[:first_exchange] or "partial_sum" in plan
    assert "partial_sum(runs_scored" in plan


def test_stored_season_read_prunes_partitions(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="crease-plan-")
    jobs.process_season(spark, sf_tiny, root, 2009)
    jobs.process_season(spark, sf_tiny, root, 2010)
    deliveries = jobs.processed_tables(spark, root, 2010)["deliveries"]
    plan = plan_of(deliveries)
    assert re.search(r"PartitionFilters: \[.*\(season#\d+ = 2010\)", plan), plan
    assert {r.season for r in deliveries.select("season").distinct().collect()} == {2010}


@pytest.mark.parametrize(
    "name, table",
    [
        ("column_profile", "ball_by_ball"),
        ("null_check", "player_match"),
        ("duplicate_check", "ball_by_ball"),
        ("approx_column_cardinality", "ball_by_ball"),
    ],
)
def test_whole_table_checks_scan_once(spark, sf_small, name, table):
    plan = plan_of(getattr(queries, name)(spark, sf_small))
    assert len(_scan_blocks(plan, f"{table}.parquet")) == 1, plan


@pytest.mark.parametrize("name", ["value_frequencies", "distinct_values"])
def test_per_column_limits_run_before_the_shuffle(spark, sf_small, name):
    plan = plan_of(getattr(queries, name)(spark, sf_small))
    assert "WindowGroupLimit" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
DATAFRAME_QUERIES = [
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == "crease.queries"
    and not name.startswith("stream_")
    and name
    not in {
        "land_raw_tables", "process_season", "publish_reports", "refresh_season", "backfill_seasons",
        "profile_raw_tables", "quarantine_bad_dates",
        "match_winner_model", "wicket_probability_model",
    }
]


@pytest.mark.parametrize("name", DATAFRAME_QUERIES)
def test_no_python_on_executors(spark, sf_tiny, name):
    plan = plan_of(getattr(queries, name)(spark, sf_tiny))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_raw_tables_bind_by_position_without_extra_casts(spark, sf_tiny):
    plan = plan_of(read_raw(spark, sf_tiny, "ball_by_ball").where("season = 2010").select("match_id"))
    assert "try_cast" not in plan.lower()
    assert "EqualTo(season,2010)" in plan


def test_landed_raw_season_read_prunes_partitions(spark, sf_tiny):
    from crease.operators.cleaning import clean_deliveries

    root = tempfile.mkdtemp(prefix="crease-plan-")
    jobs.land_raw_tables(spark, sf_tiny, root)
    season = clean_deliveries(jobs.landed_tables(spark, root)["ball_by_ball"], 2011)
    plan = plan_of(season)
    assert re.search(r"PartitionFilters: \[.*\(season#\d+ = 2011\)", plan), plan
