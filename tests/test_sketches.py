"""Estimates against exact brute-force answers computed by DuckDB."""

from __future__ import annotations

import math

from crease import queries
from tests.oracle import duckdb_rows


def test_distinct_batters_within_five_percent(spark, sf_small):
    got = {r.season: r.estimated_batters for r in queries.approx_distinct_batters(spark, sf_small).collect()}
    _, exact = duckdb_rows(sf_small, "SELECT season, COUNT(DISTINCT striker) FROM ball_by_ball GROUP BY season")
    assert set(got) == {s for s, _ in exact}
    for season, n in exact:
        assert abs(got[season] - n) <= 0.05 * n


def test_column_cardinality_within_five_percent(spark, odd_dir):
    rows = queries.approx_column_cardinality(spark, odd_dir).collect()
    names = [r.attribute for r in rows]
    _, cols = duckdb_rows(odd_dir, "SELECT column_name FROM (DESCRIBE ball_by_ball)")
    assert names == [c for (c,) in cols]
    counts = ", ".join(f"COUNT(DISTINCT CAST({c} AS VARCHAR))" for c in names)
    _, exact = duckdb_rows(odd_dir, f"SELECT {counts} FROM ball_by_ball")
    for row, n in zip(rows, exact[0]):
        assert abs(row.estimated_distinct - n) <= 0.05 * n, row.attribute


def test_heavy_strikers(spark, sf_small):
    got = {r.striker: r.share for r in queries.approx_heavy_strikers(spark, sf_small).collect()}
    _, exact = duckdb_rows(
        sf_small,
        "SELECT striker, COUNT(*) / (SELECT COUNT(*) FROM ball_by_ball) FROM ball_by_ball "
        "WHERE striker IS NOT NULL GROUP BY striker",
    )
    shares = dict(exact)
    assert 7 in got
    for striker, share in shares.items():
        if share >= 0.01:
            assert striker in got
        if share < 0.005:
            assert striker not in got
    for striker, share in got.items():
        assert abs(share - shares[striker]) <= 0.1 * shares[striker]


def test_match_total_quantiles_within_rank_bounds(spark, odd_dir):
    got = {r.venue_name: r for r in queries.approx_match_total_quantiles(spark, odd_dir).collect()}
    _, rows = duckdb_rows(
        odd_dir,
        "WITH m AS (SELECT DISTINCT match_id, venue_name FROM match_details), "
        "t AS (SELECT match_id, SUM(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0)) AS total "
        "FROM ball_by_ball GROUP BY match_id) "
        "SELECT m.venue_name, list_sort(list(t.total)) FROM m JOIN t USING (match_id) GROUP BY m.venue_name",
    )
    assert set(got) == {v for v, _ in rows}

    def exact_quantile(values, q):
        q = min(max(q, 0.0), 1.0)
        need = max(1, math.ceil(q * len(values) - 1e-12))
        return values[need - 1]

    for venue, totals in rows:
        row = got[venue]
        assert row.matches == len(totals)
        for q, est in ((0.5, row.median_total), (0.9, row.p90_total)):
            assert exact_quantile(totals, q - 0.01) <= est <= exact_quantile(totals, q + 0.01)


def test_cardinality_counts_empty_text_and_skips_null(spark):
    from crease.operators import sketches

    df = spark.createDataFrame([("", True, 1), ("a", False, None), (None, None, 1), ("a", True, 2)], "s string, b boolean, i int")
    got = {r.attribute: r.estimated_distinct for r in sketches.approx_column_cardinality(df).collect()}
    assert got == {"s": 2.0, "b": 2.0, "i": 2.0}
