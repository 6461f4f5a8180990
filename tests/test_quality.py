"""Data-quality checks and profiles: reference SQL on the test tables, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import queries
from crease.operators import profiling, quality

CHECKS = [
    "null_check",
    "duplicate_check",
    "duplicate_check_on_key",
    "distinct_column",
    "distinct_values",
    "top_value",
    "column_profile",
    "value_frequencies",
    "table_overview",
    "quality_audit",
    "replacement_char_values",
    "rows_by_team_season",
    "matches_without_win_type",
    "dedup_deliveries",
]


def test_dedup_on_key_keeps_one_whole_row_per_key(spark, odd_dir):
    from crease.sources.raw import read_raw

    raw = read_raw(spark, odd_dir, "ball_by_ball")
    keys = ["match_id", "innings_no", "over_id", "ball_id"]
    out = queries.dedup_deliveries_on_key(spark, odd_dir)
    assert out.columns == raw.columns
    assert out.count() == raw.select(keys).distinct().count()
    assert out.select(keys).distinct().count() == out.count()
    fresh = read_raw(spark, odd_dir, "ball_by_ball")
    same_row = [out[c].eqNullSafe(fresh[c]) for c in raw.columns]
    assert out.join(fresh, same_row, "left_anti").count() == 0


SMALL = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("c", T.BooleanType()),
    ]
)
SMALL_ROWS = [
    ("x", 1, True),
    ("x", 1, True),
    ("N/A", None, None),
    ("", 10, False),
    (None, 9, False),
    (" n/a", 9, None),
]


def test_null_check_counts_tokens_without_trimming(spark):
    df = spark.createDataFrame(SMALL_ROWS, SMALL)
    row = quality.null_check(df).collect()[0]
    assert row.asDict() == {"a_count": 3, "b_count": 1, "c_count": 2}


def test_null_check_on_empty_table_gives_zeros(spark):
    df = spark.createDataFrame([], SMALL)
    row = quality.null_check(df).collect()[0]
    assert row.asDict() == {"a_count": 0, "b_count": 0, "c_count": 0}


def test_duplicate_checks(spark):
    df = spark.createDataFrame(SMALL_ROWS, SMALL)
    row = quality.duplicate_check(df).collect()[0]
    assert (row.row_count, row.distinct_count, row.verdict) == (6, 5, "Duplicates Found")
    row = quality.duplicate_check(df, "b").collect()[0]
    assert (row.row_count, row.distinct_count) == (6, 4)
    row = quality.duplicate_check(df.distinct(), ["a", "b"]).collect()[0]
    assert row.verdict == "No Duplicates Found"
    empty = quality.duplicate_check(spark.createDataFrame([], SMALL)).collect()[0]
    assert (empty.row_count, empty.distinct_count, empty.verdict) == (0, 0, "No Duplicates Found")


def test_profile_of_hand_computed_column(spark):
    # runs of nine deliveries, one NULL: 9 rows, 7 distinct, top value 6 twice
    runs = [4, 0, 6, 1, 2, None, 3, 5, 6]
    df = spark.createDataFrame([(r,) for r in runs], "runs_scored int")
    row = profiling.column_profile(df).collect()[0]
    assert row.row_count == 9
    assert row.unique_count == 7 and row.unique_pct == "77.78%"
    assert row.missing_count == 1 and row.missing_pct == "11.11%"
    assert (row.min_value, row.max_value) == ("0", "6")
    assert row.avg_value == 3.38 and row.sum_value == 27.0
    assert row.avg_length == 0.89
    assert (row.top_value, row.top_frequency, row.top_pct) == ("6", 2, 22.22)


def test_profile_text_order_and_null_top(spark):
    df = spark.createDataFrame([("10",), ("9",), (None,), (None,), ("b",)], "v string")
    row = profiling.column_profile(df).collect()[0]
    assert (row.min_value, row.max_value) == ("10", "b")
    assert row.top_value is None and row.top_frequency == 2
    assert row.avg_value == 9.5 and row.sum_value == 19.0
    assert row.unique_pct == "60.0%"


def test_profile_handles_awkward_column_names(spark):
    df = spark.createDataFrame([(1, "a", 2)], "`attribute` int, `count` string, `a.b c` int")
    rows = profiling.column_profile(df).collect()
    assert [r.attribute for r in rows] == ["attribute", "count", "a.b c"]
    assert [r.top_value for r in rows] == ["1", "a", "2"]


def test_top_value_ties_go_to_smallest_with_null_first(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("a",), (None,)], "v string")
    row = profiling.top_value(df).collect()[0]
    assert row.top_value is None and row.top_frequency == 2 and row.top_pct == 33.33
    row = profiling.top_value(df.where(F.col("v").isNotNull())).collect()[0]
    assert row.top_value == "a"


def test_value_frequencies_rank_and_cap(spark):
    df = spark.createDataFrame([(str(i % 4),) for i in range(10)] + [(None,)], "v string")
    rows = profiling.value_frequencies(df, k=3).collect()
    assert [(r.rank, r.value, r.frequency) for r in rows] == [(1, "0", 3), (2, "1", 3), (3, "2", 2)]
    assert rows[0].pct == 27.27


def test_distinct_values_cap_keeps_smallest(spark):
    df = spark.createDataFrame([(str(i),) for i in range(20)] + [(None,), ("5",)], "v string")
    rows = quality.distinct_values(df, cap=4).collect()
    assert sorted(rows, key=lambda r: (r.value is not None, r.value)) == [
        ("v", None),
        ("v", "0"),
        ("v", "1"),
        ("v", "10"),
    ]


def test_distinct_values_keeps_the_smallest_under_a_large_cap(spark):
    df = spark.range(6000).selectExpr("id", "id % 3 AS few")
    rows = quality.distinct_values(df, cap=5000).collect()
    assert sorted(r.value for r in rows if r.attribute == "id") == sorted(map(str, range(6000)))[:5000]
    assert sorted(r.value for r in rows if r.attribute == "few") == ["0", "1", "2"]


def test_same_rows_compares_tables_without_an_exchange(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "2")]
    df = spark.createDataFrame(rows, "n int, t string")
    made = lambda other: spark.createDataFrame(other, "x int, y string")
    assert quality.same_rows(df, made(rows[::-1])) == (4, True)
    for other in (rows[1:], [*rows[1:], (2, None)], [*rows[:3], (2, "a")], [*rows[:2], (None, None), (2, "2")], []):
        assert quality.same_rows(df, made(other)) == (4, False)
    assert quality.same_rows(made([]), made([])) == (0, True)


def _exchanged(df) -> str:
    """The lines of the plan that exchange rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "hashpartitioning" in line)


def test_whole_rows_are_counted_by_their_digests(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (None, "1")], "first_column int, second_column string")
    counted = quality.duplicate_check(df)
    assert tuple(counted.first()) == (4, 3, quality.DUPLICATES_FOUND)
    assert _exchanged(counted) and "_column" not in _exchanged(counted)


def test_tables_are_summed_up_by_the_digests_of_their_rows(spark):
    df = spark.createDataFrame([(1, "NA"), (1, "NA"), (1, None), (None, "1")], "first_column int, second_column string")
    overview, audit = quality.table_overview({"t": df}), quality.quality_audit({"t": df})
    assert tuple(overview.first()) == ("t", 4, 2, 2, 1)
    assert tuple(audit.first())[:2] == ("t", 4) and audit.first()["duplicate_rows"] == 1
    assert "_column" not in _exchanged(overview) + _exchanged(audit)


def test_rows_with_keys_of_their_own_are_told_apart_from_repeated_ones(spark):
    df = spark.range(3000).selectExpr("if(id < 10, null, id) AS k", "id % 7 AS v", "cast(id AS string) AS t")
    repeated, single = quality.split_repeated(df, ["k"])
    assert {r["t"] for r in repeated.collect()} >= {str(n) for n in range(10)}
    assert single.count() > 2900 and single.count() + repeated.count() == 3000
    assert "hashpartitioning(t" not in _exchanged(single)
    assert quality.drop_repeated_keys(df, ["k"]).count() == 2991
    assert quality.drop_repeated_rows(df.unionAll(df)).count() == 3000


def test_null_like_cells_become_text_only_where_a_token_can_match(spark):
    df = spark.createDataFrame([("N/A", 5, True), ("5", None, None), ("true", 7, False)], SMALL)
    found = quality.null_check(df)
    assert tuple(found.first()) == (1, 1, 1)
    assert "cast(b" not in found._jdf.queryExecution().analyzed().toString()
    assert tuple(quality.null_check(df, ["5", "true"]).first()) == (2, 2, 2)


def test_few_single_rows_are_taken_for_repeated_ones(spark, monkeypatch):
    monkeypatch.setattr(quality, "_MARK_WORDS", 256)
    rows = spark.range(10_000).unionAll(spark.range(1_000))
    repeated, single = quality.split_repeated(rows, ["id"])
    found, alone = {r.id for r in repeated.collect()}, [r.id for r in single.collect()]
    assert found >= set(range(1_000)) and len(found) < 1_200
    assert sorted([*found, *alone]) == list(range(10_000))


def test_key_hashes_are_dealt_before_they_are_counted(spark):
    rows = spark.range(10)
    plan = quality.split_repeated(rows, ["id"])[1]._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate(keys=[_code") < plan.index("Exchange hashpartitioning(_code")
