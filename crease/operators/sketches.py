"""Estimates from mergeable sketches: distinct counts (HyperLogLog++), quantiles (Greenwald-Khanna
summaries) and hot keys.

Every estimate is a partial aggregate: each task builds a small sketch of its rows and only the
sketches are shuffled and merged, so a key holding a large share of the rows costs nothing extra
and the shuffle does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import as_text
from crease.operators.melt import attribute_name, column

# Relative standard deviation asked of the distinct-count sketches: about 1%, so estimates land
# well within 5% of the exact count.
DISTINCT_RSD = 0.01

# Buckets of the per-column HyperLogLog sketches, as a power of two: 2^14 gives about 0.8%.
HLL_LG_BUCKETS = 14

# Accuracy of the quantile sketches: rank error at most 1 / 10,000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group``, as a double."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias(name))


def sketch_input(c, data_type: T.DataType):
    """A column as a distinct-count sketch takes it, with distinct values kept distinct: integers
    as they are, booleans as 0/1, anything else as a 64-bit hash of its text (the sketch would skip
    empty text, which is a value). NULL stays NULL and is not counted."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c
    if isinstance(data_type, T.BooleanType):
        return c.cast("int")
    return F.when(c.isNotNull(), F.xxhash64(as_text(c)))


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """``(attribute, estimated_distinct)`` for every column, in column order.

    One pass keeps one HyperLogLog sketch (2^14 buckets, about 0.8% relative error) per column;
    tasks merge sketches, never rows, so the cost is one scan whatever the cardinalities.
    """
    names = list(df.columns)
    one_row = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(column(df, f.name), f.dataType), HLL_LG_BUCKETS)).alias(
                f"_e{i}"
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    slots = [f"_e{i}" for i in range(len(names))]
    melted = one_row.unpivot([], slots, "slot", "estimate").select(
        F.substring("slot", 3, 10).cast("int").alias("pos"), "estimate"
    )
    return melted.select(
        attribute_name(names).alias("attribute"), F.col("estimate").cast("double").alias("estimated_distinct"), "pos"
    ).orderBy("pos").drop("pos")


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys (NULL excluded) holding at least ``min_share`` of all rows, with their share.

    Rows per key are counted with a map-side partial aggregate, so a hot key arrives at its
    reducer as one row per task; the shares are exact, which bounds every estimate error at zero.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        per_key.where(F.col(key).isNotNull())
        .select(key, (F.col("_rows") / total).alias("share"))
        .where(F.col("share") >= min_share)
    )


def quantiles_per_group(
    values: DataFrame, group: str, value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Per ``group``: exact row count as ``matches`` and estimated quantiles of ``value``."""
    probs = list(quantiles.values())
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("_q"),
    )
    return stats.select(
        group,
        "matches",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)],
    )
