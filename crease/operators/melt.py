"""Melting a table into (column, value) rows, the shape every per-column check works on.

Every column is read as text (integers in decimal, booleans ``true``/``false``, NULL kept) and
unpivoted, so a check over C columns is one scan and one aggregate instead of C of each. Columns
are addressed by position, so names with dots or spaces, or names such as ``attribute`` and
``count``, cannot collide with the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import as_text

_RANK_BUCKETS = 1024


def column(df: DataFrame, name: str):
    """``df``'s column ``name``, quoted so that dots, spaces and backticks are taken literally."""
    return df["`" + name.replace("`", "``") + "`"]


def attribute_name(names: list[str], position: str = "pos"):
    """The column name of position ``position`` (0-based) as a literal lookup."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.col(position) + 1)


def melt(df: DataFrame, columns: list[str] | None = None, key: str | None = None) -> DataFrame:
    """Rows of ``(pos, value)``: ``pos`` the 0-based position of the column in ``columns``
    (default: all columns in order), ``value`` its text. One output row per input row and column, with the row's ``key`` column as
    ``row_key`` if one is named.
    """
    columns = list(df.columns if columns is None else columns)
    slots = [f"_v{i}" for i in range(len(columns))]
    keys = ["row_key"] if key else []
    as_slots = df.select(
        *[column(df, key).alias(k) for k in keys], *[as_text(column(df, c)).alias(s) for c, s in zip(columns, slots)]
    )
    return as_slots.unpivot(keys, slots, "slot", "value").select(
        *keys, F.substring("slot", 3, 10).cast("int").alias("pos"), "value"
    )


def _holds_integers(data_type: T.DataType) -> bool:
    """Types whose text is the decimal text of a 64-bit integer (booleans as 0/1)."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.BooleanType)):
        return True
    return isinstance(data_type, T.DecimalType) and data_type.scale == 0 and data_type.precision <= 18


def value_counts(df: DataFrame, columns: list[str] | None = None, key: str | None = None) -> DataFrame:
    """``(pos, value, n)``: rows per column and distinct text value, NULL one value; with a ``key`` column,
    counted apart for each of its values, which come first as ``row_key``.

    Integer and boolean columns are grouped by their 64-bit value and only the distinct values are
    turned into text afterwards, so the per-row work is hashing numbers, not building strings.
    The count is partially aggregated on each map task before the shuffle, so a value that fills a
    large share of the table - a season, or NULL in a sparse column - arrives as one row per task,
    not as its rows.
    """
    columns = list(df.columns if columns is None else columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    no_long, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    slots, booleans = [], []
    for i, name in enumerate(columns):
        data_type = fields[name]
        if isinstance(data_type, T.BooleanType):
            booleans.append(i)
        if _holds_integers(data_type):
            slot = F.struct(F.lit(i).alias("pos"), column(df, name).cast("long").alias("n_value"), no_text.alias("t_value"))
        else:
            slot = F.struct(F.lit(i).alias("pos"), no_long.alias("n_value"), as_text(column(df, name)).alias("t_value"))
        slots.append(slot)
    keys = ["row_key"] if key else []
    counted = (
        df.select(*[column(df, key).alias(k) for k in keys], F.inline(F.array(*slots)))
        .groupBy(*keys, "pos", "n_value", "t_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    number_text = F.col("n_value").cast("string")
    if booleans:
        number_text = F.when(
            F.col("pos").isin(booleans), F.when(F.col("n_value") == 1, "true").when(F.col("n_value") == 0, "false")
        ).otherwise(number_text)
    return counted.select(*keys, "pos", F.coalesce(F.col("t_value"), number_text).alias("value"), "n")


def first_per_column(counts: DataFrame, order: list[Column], k: int, rank: str) -> DataFrame:
    """The first ``k`` rows of each ``pos`` in the given order, with their place in ``rank``.

    Rows are ranked within hash buckets of their values first, many buckets in parallel; the final
    ranking then sees at most ``k`` rows of each bucket, however many values a column has.
    """
    bucket = F.pmod(F.xxhash64("value"), F.lit(_RANK_BUCKETS))
    for window in (Window.partitionBy("pos", bucket), Window.partitionBy("pos")):
        counts = counts.withColumn(rank, F.row_number().over(window.orderBy(*order))).where(F.col(rank) <= k)
    return counts
