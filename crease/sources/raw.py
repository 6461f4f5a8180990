"""Read the raw league files, binding every column to its fixed schema by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources import csv as csv_io
from crease.sources.schemas import RAW_BY_NAME, RAW_TABLES, RawTable


def bind_by_position(df: DataFrame, table: RawTable) -> DataFrame:
    """Rename and type the columns of ``df`` by position to ``table``'s schema.

    Header names are ignored. A value that does not fit its declared type becomes NULL and the
    row is kept, as a permissive CSV read does. Missing trailing columns are NULL; extra columns
    are dropped. Casts to the type a column already has are removed by the optimizer, so filters
    on the result still reach the Parquet scan.
    """
    cols = []
    for i, field in enumerate(table.schema.fields):
        if i < len(df.columns):
            src = df[df.columns[i]]
            expr = src if df.schema.fields[i].dataType == field.dataType else src.try_cast(field.dataType)
        else:
            expr = F.lit(None).cast(field.dataType)
        cols.append(expr.alias(field.name))
    return df.select(cols)


def raw_path(source_dir: str, table: RawTable, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table.name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet", **csv_options: bool) -> DataFrame:
    """Read one raw table (``team``, ``player``, ``match_details``, ``player_match`` or
    ``ball_by_ball``) from ``source_dir``, bound to its fixed schema by position.

    ``fmt`` is ``parquet`` (one ``<name>.parquet`` per table) or ``csv`` (``<name>.csv`` with a
    header line). ``csv_options`` go to :func:`crease.sources.csv.read_csv_typed`, for files that
    write flags as 0 and 1 or have line breaks inside fields.
    """
    table = RAW_BY_NAME[name]
    path = raw_path(source_dir, table, fmt)
    if fmt == "csv":
        return csv_io.read_csv_typed(spark, path, table.schema, **csv_options)
    return bind_by_position(spark.read.format(fmt).load(path), table)


def read_raw_tables(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", **csv_options: bool
) -> dict[str, DataFrame]:
    """All five raw tables by name."""
    return {t.name: read_raw(spark, source_dir, t.name, fmt, **csv_options) for t in RAW_TABLES}


def read_raw_texts(spark: SparkSession, source_dir: str, multi_line: bool = False) -> dict[str, DataFrame]:
    """All five raw CSV files by name, with names from their header lines and every column as text."""
    return {t.name: csv_io.read_csv_untyped(spark, raw_path(source_dir, t, "csv"), multi_line) for t in RAW_TABLES}
