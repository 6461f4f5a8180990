"""Column expressions: dates, text fixes, null-like tokens and rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.functions import (
    is_null_like,
    normalise_name,
    percent,
    percent_label,
    round_half_up_ratio,
    strip_replacement_char,
)

DATES = [
    ("4/8/1985", "08-04-1985"),
    ("12/25/1990", "25-12-1990"),
    ("04/08/2008", "08-04-2008"),
    ("2/29/2000", "29-02-2000"),
    ("2/29/1900", None),
    ("2/30/2008", None),
    ("31/12/2008", None),
    ("4/8/08", None),
    ("2008-04-08", None),
    (" 4/8/2008", None),
    ("4/8/2008 ", None),
    ("0/1/2000", None),
    ("1/0/2000", None),
    ("13/1/2000", None),
    ("1/1/0000", None),
    ("4/8/20080", None),
    ("", None),
    (None, None),
]


def test_text_fixes(spark):
    # Made-up values with the replacement character in odd places.
    df = spark.createDataFrame([("\ufffdRight-hand bat",), ("a\ufffd b\ufffd",), ("N/A",), (None,)], "s string")
    got = [r.s for r in df.select(strip_replacement_char("s").alias("s")).collect()]
    assert got == ["Right-hand bat", "a b", "N/A", None]
    flags = [r.f for r in df.select(is_null_like("s").alias("f")).collect()]
    assert flags == [False, False, True, True]


def test_normalised_names(spark):
    df = spark.createDataFrame([("M. Chinnaswamy  Stadium ",), ("m chinnaswamy stadium,",), ("Éden Gardens",)], "v string")
    assert [r.n for r in df.select(normalise_name("v").alias("n")).collect()] == [
        "m chinnaswamy stadium", "m chinnaswamy stadium", "éden gardens"
    ]


@pytest.mark.parametrize(
    "n, d, want",
    [(1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (1, 800, 0.13), (201, 20000, 1.01), (0, 5, 0.0), (5, 5, 100.0)],
)
def test_percent_rounds_half_up(spark, n, d, want):
    row = spark.range(1).select(percent(F.lit(n), F.lit(d)).alias("p"), percent_label(percent(F.lit(n), F.lit(d))).alias("l")).collect()[0]
    assert row.p == want and row.l == f"{want}%"


def test_ratio_by_zero_is_null(spark):
    assert spark.range(1).select(round_half_up_ratio(F.lit(1), F.lit(0)).alias("r")).collect()[0].r is None
