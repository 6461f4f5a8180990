"""CSV readers in the three modes the loads and the profiling use.

* typed: bound to a fixed schema by position, header names ignored; a field that does not parse
  becomes NULL and the row is kept (PERMISSIVE);
* untyped: names from the header line, every column text;
* headerless: the first line is data, every column text, named ``_c0``, ``_c1``, ...

Quoting follows RFC 4180 (a quote inside a quoted field is doubled). ``multi_line`` allows line
breaks inside quoted fields; it makes each file a single split, so leave it off for large files
that have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _reader(spark: SparkSession, header: bool, multi_line: bool):
    return (
        spark.read.option("header", header)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    lenient_booleans: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV against ``schema``, binding columns by position.

    With ``lenient_booleans`` the boolean columns are read as text and converted with a lenient
    cast, so ``0`` and ``1`` become ``false`` and ``true`` instead of NULL.
    """
    reader = _reader(spark, header, multi_line).option("enforceSchema", True)
    if not lenient_booleans:
        return reader.schema(schema).csv(path)
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if isinstance(f.dataType, T.BooleanType) else f
            for f in schema.fields
        ]
    )
    df = reader.schema(as_text).csv(path)
    return df.select(
        [
            df[f.name].try_cast(T.BooleanType()).alias(f.name)
            if isinstance(f.dataType, T.BooleanType)
            else df[f.name]
            for f in schema.fields
        ]
    )


def read_csv_untyped(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with column names from its header line and every column as text."""
    return _reader(spark, True, multi_line).csv(path)


def read_csv_headerless(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV whose first line is data: every column text, named ``_c0``, ``_c1``, ..."""
    return _reader(spark, False, multi_line).csv(path)
