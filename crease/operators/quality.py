"""Data-quality checks that work on any flat table.

Each check is one DataFrame plan - one scan and at most two shuffles - whatever the table's width:
null-like counts, repeated rows or keys, distinct values, and values with broken encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import NULL_LIKE_TOKENS, REPLACEMENT_CHAR, is_null_like, row_digest
from crease.operators.melt import attribute_name, column, first_per_column, melt, value_counts

DUPLICATES_FOUND = "Duplicates Found"
NO_DUPLICATES_FOUND = "No Duplicates Found"
INTEGER_TEXT = re.compile("-?[0-9]+")
_MARK_WORDS = 1 << 20
_MARK_SHIFTS = (32, 38, 44, 50)


def null_check(df: DataFrame, tokens: Iterable[str] = NULL_LIKE_TOKENS) -> DataFrame:
    """One row with ``<column>_count`` per column: rows that are NULL or whose text, lower-cased,
    equals one of ``tokens`` (no trimming). An empty table gives zeros."""
    return df.agg(*[F.count_if(flag).alias(f"{c}_count") for c, flag in zip(df.columns, _null_like(df, tokens))])


def _null_like(df: DataFrame, tokens: Iterable[str]) -> list[Column]:
    """Per column of ``df``, whether a cell is null-like; cells become text only where a token can match."""
    tokens, flags = list(tokens), []
    for field in df.schema.fields:
        cell, possible = column(df, field.name), tokens
        if isinstance(field.dataType, T.IntegralType):
            possible = [t for t in tokens if INTEGER_TEXT.fullmatch(t)]
        elif isinstance(field.dataType, T.BooleanType):
            possible = [t for t in tokens if t in ("true", "false")]
        flags.append(is_null_like(cell, possible) if possible else cell.isNull())
    return flags


_col = column


def _digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    return row_digest([column(df, c) for c in (df.columns if columns is None else columns)]).alias("_digest")


def _verdict(row_count, distinct_count):
    return F.when(distinct_count < row_count, F.lit(DUPLICATES_FOUND)).otherwise(F.lit(NO_DUPLICATES_FOUND))


def duplicate_check(df: DataFrame, keys: str | Sequence[str] | None = None) -> DataFrame:
    """One row: ``row_count``, ``distinct_count`` (distinct whole rows, or distinct ``keys``
    combinations; NULLs equal) and ``verdict``.

    Both counts come from one grouping: rows are grouped by the key (partially, map-side), and the
    group sizes are summed, so the table is scanned once. Whole rows are grouped by their digests.
    """
    if keys is None:
        key_cols = [_digest(df)]
    else:
        key_cols = [column(df, c) for c in ([keys] if isinstance(keys, str) else keys)]
    groups = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_rows"))
    totals = groups.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    )
    return totals.select("row_count", "distinct_count", _verdict(F.col("row_count"), F.col("distinct_count")).alias("verdict"))


def duplicate_check_on_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """:func:`duplicate_check` over key columns, given as one name or a list."""
    return duplicate_check(df, keys)


def distinct_column(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included as one row, exact text."""
    return df.select(_col(df, column)).distinct()


def distinct_values(df: DataFrame, cap: int = 1000) -> DataFrame:
    """``(attribute, value)``: per column, its ``cap`` smallest distinct values as text in
    code-point order, NULL first.

    The values of a column are ranked in parts first, so no task sorts them all, whatever ``cap`` is.
    """
    names = list(df.columns)
    distinct = value_counts(df).select("pos", "value")
    first = first_per_column(distinct, [F.col("value").asc_nulls_first()], cap, "_rank")
    return first.select(attribute_name(names).alias("attribute"), "value")


def value_counts_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(attribute, value, row_count)``: rows per column and raw text value, NULL one value."""
    columns = list(columns)
    return value_counts(df, columns).select(
        attribute_name(columns).alias("attribute"), "value", F.col("n").alias("row_count")
    )


def replacement_char_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, attribute, value, rows)``: distinct text values that start with U+FFFD,
    a sign of broken encoding, with the number of rows holding each. Only text columns are read."""
    parts = []
    for table_name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        found = (
            melt(df, text_cols)
            .where(F.col("value").startswith(REPLACEMENT_CHAR))
            .groupBy("pos", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            found.select(
                F.lit(table_name).alias("table_name"),
                attribute_name(text_cols).alias("attribute"),
                "value",
                "rows",
            )
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _row_summary(df: DataFrame, flags: Iterable[Column]) -> DataFrame:
    """``(row_count, distinct_rows, flagged_cells)`` of one table in one scan: flagged cells are counted
    per row, and rows are grouped by their digests (NULLs equal), so no whole row is exchanged."""
    flagged = sum((flag.cast("int") for flag in flags), F.lit(0))
    rows = df.select(_digest(df), flagged.cast("long").alias("_flagged"))
    groups = rows.groupBy("_digest").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_flagged").alias("_flagged"))
    return groups.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("_flagged"), F.lit(0)).cast("long").alias("flagged_cells"),
    )


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``row_count``, ``column_count``, ``missing_cells`` (true NULLs) and
    ``duplicate_rows`` (rows minus distinct whole rows)."""
    parts = []
    for table_name, df in tables.items():
        summary = _row_summary(df, [column(df, c).isNull() for c in df.columns])
        parts.append(
            summary.select(
                F.lit(table_name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
                F.col("flagged_cells").alias("missing_cells"),
                (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return _union(parts)


def quality_audit(tables: Mapping[str, DataFrame], tokens: Iterable[str] = NULL_LIKE_TOKENS) -> DataFrame:
    """One row per table: ``row_count``, ``null_like_cells`` (as :func:`null_check` counts them),
    ``duplicate_rows`` and the duplicate ``verdict``."""
    tokens = list(tokens)
    parts = []
    for table_name, df in tables.items():
        summary = _row_summary(df, _null_like(df, tokens))
        duplicate_rows = F.col("row_count") - F.col("distinct_rows")
        parts.append(
            summary.select(
                F.lit(table_name).alias("table_name"),
                "row_count",
                F.col("flagged_cells").alias("null_like_cells"),
                duplicate_rows.alias("duplicate_rows"),
                F.when(duplicate_rows > 0, F.lit(DUPLICATES_FOUND)).otherwise(F.lit(NO_DUPLICATES_FOUND)).alias("verdict"),
            )
        )
    return _union(parts)


def same_rows(df: DataFrame, other: DataFrame) -> tuple[int, bool]:
    """The number of rows of ``df``, and whether ``other`` holds the same rows equally often, in any order.

    Columns are matched by position and must be of the same types. Each table is summed up where it is read,
    as its row count and the sums of two 64-bit digests of its rows, so no row is exchanged or stored.
    """

    def summed(table: DataFrame) -> tuple:
        digests = table.select(row_digest([column(table, c) for c in table.columns]).alias("d"))
        sums = [F.sum(F.col(f"d.h{k}").cast("decimal(38,0)")) for k in (1, 2)]
        return tuple(digests.agg(F.count(F.lit(1)), *sums).first())

    found = summed(df)
    return found[0], found == summed(other)


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged and with repeats; text such as ``NA`` is a value."""
    return df.where(_col(df, column).isNull())


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may share their ``keys`` with another row, and those that certainly do not.

    Only hashes of the keys are exchanged. Those found more than once are marked in a table of bits, which
    every task gets, so the rows themselves stay where they are read. The table has a bounded size: the more
    keys repeat, the more single rows are taken for repeated ones, which is safe. A key has four bits of one
    word, so that few single rows are, even when a word holds several keys.

    Hashes are dealt before they are counted, since hardly any repeats within the part of a table that one task
    reads: counting them there would hold them all in memory and spare nothing. They are dealt to all shuffle
    partitions, which are not merged, so that each counts few.
    """
    keyed = df.withColumn("_code", _digest(df, keys)["h1"])
    place = F.col("_code").bitwiseAND(F.lit(_MARK_WORDS - 1))
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(_code, {k}) & 63 as int))" for k in _MARK_SHIFTS))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes = keyed.select("_code").repartition(parts, "_code")
    repeated = codes.groupBy("_code").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    marks = repeated.groupBy(place.alias("_place")).agg(F.bit_or(bits).alias("_bits"))
    marked = keyed.join(F.broadcast(marks), place == F.col("_place"), "left")
    maybe = F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(bits) == bits
    extra = ["_code", "_place", "_bits"]
    return marked.where(maybe).drop(*extra), marked.where(~maybe).drop(*extra)


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row (NULLs equal); rows that differ anywhere all stay."""
    repeated, single = split_repeated(df, df.columns)
    return single.unionAll(repeated.dropDuplicates())


def drop_repeated_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One whole, unchanged row per distinct key (NULLs equal); which row is kept among rows
    that differ is left open."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    repeated, single = split_repeated(df, keys)
    return single.unionAll(repeated.dropDuplicates(keys))
