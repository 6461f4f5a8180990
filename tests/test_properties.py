"""Checks and profiles against plain Python on random small tables, with ANSI mode on and off."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crease.operators import profiling, quality

TEXT = st.one_of(st.none(), st.sampled_from(["", "N/A", "n/a", "NULL", "null", " n/a", "NA", "x", "10", "9", "é", "\ufffdx"]))
NUMBER = st.one_of(st.none(), st.integers(min_value=-3, max_value=12))
FLAG = st.one_of(st.none(), st.booleans())
ROWS = st.lists(st.tuples(TEXT, NUMBER, FLAG), min_size=1, max_size=25)
SCHEMA = "t string, n int, b boolean"

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def half_up(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def pct(part: int, whole: int) -> float:
    return half_up(Decimal(part * 100) / Decimal(whole))


@SETTINGS
@given(rows=ROWS)
def test_null_check(spark, ansi, rows):
    got = quality.null_check(spark.createDataFrame(rows, SCHEMA)).collect()[0].asDict()
    for i, name in enumerate(["t", "n", "b"]):
        want = sum(1 for r in rows if r[i] is None or text_of(r[i]).lower() in ("null", "", "n/a"))
        assert got[f"{name}_count"] == want


@SETTINGS
@given(rows=ROWS)
def test_duplicate_check(spark, ansi, rows):
    got = quality.duplicate_check(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (got.row_count, got.distinct_count) == (len(rows), len(set(rows)))
    on_key = quality.duplicate_check(spark.createDataFrame(rows, SCHEMA), ["n", "b"]).collect()[0]
    assert on_key.distinct_count == len({(r[1], r[2]) for r in rows})


@SETTINGS
@given(rows=ROWS)
def test_column_profile(spark, ansi, rows):
    profile = {r.attribute: r for r in profiling.column_profile(spark.createDataFrame(rows, SCHEMA)).collect()}
    n = len(rows)
    for i, name in enumerate(["t", "n", "b"]):
        values = [text_of(r[i]) for r in rows]
        present = [v for v in values if v is not None]
        got = profile[name]
        assert got.row_count == n
        assert got.unique_count == len(set(present))
        assert got.missing_count == n - len(present)
        assert got.unique_pct == f"{pct(len(set(present)), n)}%"
        assert (got.min_value, got.max_value) == ((min(present), max(present)) if present else (None, None))
        numbers = [Decimal(v) for v in present if v.lstrip("+-").replace(".", "", 1).isdigit()]
        if numbers:
            assert got.sum_value == float(sum(numbers))
            assert got.avg_value == half_up(sum(numbers) / len(numbers))
        else:
            assert got.sum_value is None and got.avg_value is None
        if present:
            assert got.avg_length == half_up(Decimal(sum(len(v) for v in present)) / n)
        else:
            assert got.avg_length is None
        counts = Counter(values)
        best = max(counts.values())
        top = sorted((v for v, c in counts.items() if c == best), key=lambda v: (v is not None, v or ""))[0]
        assert (got.top_value, got.top_frequency, got.top_pct) == (top, best, pct(best, n))
