"""Column profiles of any flat table.

Every profile starts from :func:`crease.operators.melt.value_counts` - rows per column and
distinct text value, reduced map-side - and derives each statistic as a count-weighted aggregate
per column. A table of any width is read once; a value held by a third of the rows is one row per
task after the first aggregate, and the per-column stage sees at most one row per task and column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import percent, percent_label, round_half_up_ratio
from crease.operators.melt import attribute_name, first_per_column, value_counts

# Text that reads as a decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

PROFILE_COLUMNS = [
    "attribute",
    "row_count",
    "unique_count",
    "unique_pct",
    "missing_count",
    "missing_pct",
    "min_value",
    "max_value",
    "avg_value",
    "sum_value",
    "avg_length",
    "top_value",
    "top_frequency",
    "top_pct",
]


def _top_struct():
    """Orders value counts most frequent first, ties to the smallest text with NULL first."""
    return F.struct(
        (-F.col("n")).alias("neg_n"),
        F.col("value").isNotNull().alias("present"),
        F.col("value").alias("value"),
    )


def _per_column(df: DataFrame) -> DataFrame:
    numeric = F.when(F.col("value").rlike(DECIMAL_NUMBER_PATTERN), F.col("value").try_cast("double"))
    return value_counts(df).groupBy("pos").agg(
        F.sum("n").alias("row_count"),
        F.count("value").alias("unique_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("missing_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(numeric * F.col("n")).alias("sum_value"),
        F.sum(F.when(numeric.isNotNull(), F.col("n"))).alias("numeric_rows"),
        F.sum(F.length("value") * F.col("n")).alias("total_length"),
        F.min(_top_struct()).alias("top"),
    )


def top_value(df: DataFrame) -> DataFrame:
    """Per column, in column order: the most frequent value as text (NULL a candidate; ties to
    the smallest, NULL first), its ``top_frequency`` and ``top_pct`` of all rows."""
    names = list(df.columns)
    stats = value_counts(df).groupBy("pos").agg(F.sum("n").alias("rows"), F.min(_top_struct()).alias("top"))
    return stats.select(
        "pos",
        attribute_name(names).alias("attribute"),
        F.col("top.value").alias("top_value"),
        (-F.col("top.neg_n")).alias("top_frequency"),
        percent(-F.col("top.neg_n"), F.col("rows")).alias("top_pct"),
    ).orderBy("pos").drop("pos")


def _profile_by_position(df: DataFrame) -> DataFrame:
    names = list(df.columns)
    stats = _per_column(df)
    top_frequency = -F.col("top.neg_n")
    return stats.select(
        "pos",
        attribute_name(names).alias("attribute"),
        "row_count",
        "unique_count",
        percent_label(percent("unique_count", "row_count")).alias("unique_pct"),
        "missing_count",
        percent_label(percent("missing_count", "row_count")).alias("missing_pct"),
        "min_value",
        "max_value",
        F.round(F.try_divide(F.col("sum_value"), F.col("numeric_rows")), 2).alias("avg_value"),
        "sum_value",
        round_half_up_ratio("total_length", "row_count").alias("avg_length"),
        F.col("top.value").alias("top_value"),
        top_frequency.alias("top_frequency"),
        percent(top_frequency, F.col("row_count")).alias("top_pct"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column, in column order, with the fields of :data:`PROFILE_COLUMNS`.

    Values are read as text. ``missing_count`` counts true NULLs; ``min_value``/``max_value``
    compare text in code-point order; ``avg_value``/``sum_value`` cover the values that read as
    decimal numbers; ``avg_length`` is total characters over all rows. Shares are rounded half-up
    to two places.
    """
    return _profile_by_position(df).orderBy("pos").drop("pos")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The column profiles of several tables stacked, ``table_name`` first, in the given order."""
    parts = [
        _profile_by_position(df).select(F.lit(table_name).alias("table_name"), F.lit(i).alias("_table"), "*")
        for i, (table_name, df) in enumerate(tables.items())
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.orderBy("_table", "pos").drop("_table", "pos")


def value_frequencies(df: DataFrame, k: int = 10) -> DataFrame:
    """``(attribute, rank, value, frequency, pct)``: per column, its ``k`` most frequent values
    (NULL a value), ranked by frequency, then text in code-point order with NULL first.

    The values of a column are ranked in parts first, so no task sorts them all, whatever ``k`` is.
    """
    names = list(df.columns)
    counts = value_counts(df)
    totals = counts.groupBy("pos").agg(F.sum("n").alias("rows"))
    top = first_per_column(counts, [F.desc("n"), F.col("value").asc_nulls_first()], k, "rank")
    return (
        top.join(totals, "pos")
        .select(
            attribute_name(names).alias("attribute"),
            F.col("rank").cast("int").alias("rank"),
            "value",
            F.col("n").alias("frequency"),
            percent("n", "rows").alias("pct"),
            "pos",
        )
        .orderBy("pos", "rank")
        .drop("pos")
    )
