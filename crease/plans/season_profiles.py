"""Column profiles that are stored per season and merged when read.

A season's profile holds, for each column, exact counts of rows and NULLs, a HyperLogLog sketch of its
values, a KLL sketch of its numbers, and every value with at least ``KEPT_SHARE`` of the season's rows. The
all-time profile is made of the stored ones alone, so a new season costs one read of that season.

Merged figures keep stated bounds in whatever order seasons arrive: distinct counts within about 1%,
medians within half a hundredth of the rows, and counts of frequent values at most ``KEPT_SHARE`` of all
rows too low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators.melt import attribute_name, column, value_counts
from crease.operators.sketches import HLL_LG_BUCKETS, sketch_input
from crease.sources.tables import read_table, write_table

#: Values below this share of a season's rows are not stored: at most 500 of a column and season are.
KEPT_SHARE = 0.002
#: The accuracy parameter of the quantile sketches: ranks are off by about 0.3% of the rows.
KLL_SIZE = 1000

_FREQUENT = T.StructType([T.StructField("value", T.StringType()), T.StructField("n", T.LongType())])
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("distinct_sketch", T.BinaryType()),
        T.StructField("number_sketch", T.BinaryType()),
        T.StructField("frequent", T.ArrayType(_FREQUENT)),
    ]
)


def profile_seasons(df: DataFrame, season_column: str) -> DataFrame:
    """One mergeable profile per season and column of ``df``."""
    names, season = list(df.columns), column(df, season_column)
    slots = []
    for k, field in enumerate(df.schema.fields):
        values = column(df, field.name)
        whole = isinstance(field.dataType, (T.IntegerType, T.LongType))
        numbers = F.kll_sketch_agg_bigint(values.cast("long"), F.lit(KLL_SIZE)) if whole else F.lit(None).cast("binary")
        slots += [F.count(values).alias(f"n{k}"), F.hll_sketch_agg(sketch_input(values, field.dataType), HLL_LG_BUCKETS).alias(f"d{k}"), numbers.alias(f"q{k}")]
    wide = df.groupBy(season.cast("int").alias("season")).agg(F.count(F.lit(1)).alias("row_count"), *slots)
    of_column = lambda k: F.struct(
        F.lit(k).alias("pos"),
        (F.col("row_count") - F.col(f"n{k}")).alias("missing_count"),
        F.col(f"d{k}").alias("distinct_sketch"),
        F.col(f"q{k}").alias("number_sketch"),
    )
    profiles = wide.select("season", "row_count", F.inline(F.array(*map(of_column, range(len(names))))))
    counts = value_counts(df, names, season_column).where("value IS NOT NULL").withColumn("row_key", F.col("row_key").cast("int"))
    counts = counts.join(F.broadcast(df.groupBy(season.cast("int").alias("row_key")).agg(F.count(F.lit(1)).alias("all"))), "row_key")
    frequent = counts.where(F.col("n") >= KEPT_SHARE * F.col("all")).groupBy(F.col("row_key").alias("season"), "pos")
    frequent = frequent.agg(F.collect_list(F.struct("value", "n")).alias("frequent"))
    return profiles.join(frequent, ["season", "pos"], "left").withColumn("attribute", attribute_name(names)).select(PROFILE_SCHEMA.names)


def store_profiles(df: DataFrame, path: str, season_column: str, seasons: list[int]) -> None:
    """Profile the rows of ``seasons`` and replace their stored profiles; others stay as they are."""
    chosen = df.where(column(df, season_column).isin(seasons))
    write_table(profile_seasons(chosen, season_column), path, "season", seasons=seasons)


def merged_profile(spark: SparkSession, path: str, min_share: float = 0.01) -> DataFrame:
    """The profile of all stored seasons together, one row per column.

    ``frequent_values`` has every value with at least ``min_share`` of the rows, and none far below.
    """
    stored = read_table(spark, path, PROFILE_SCHEMA)
    merged = stored.groupBy("attribute").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missing_count").alias("missing_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).cast("double").alias("estimated_distinct"),
        F.kll_merge_agg_bigint("number_sketch").alias("_numbers"),
        F.count("number_sketch").alias("_of_numbers"),
    )
    has_median = (F.col("_of_numbers") > 0) & (F.col("row_count") > F.col("missing_count"))
    median = F.when(has_median, F.kll_sketch_get_quantile_bigint("_numbers", F.lit(0.5)).cast("double"))
    counts = stored.select("attribute", F.inline("frequent")).groupBy("attribute", "value").agg(F.sum("n").alias("n"))
    # A stored count may lack up to KEPT_SHARE of all rows.
    least = (min_share - 1.5 * KEPT_SHARE) * F.col("row_count")
    frequent = counts.join(merged.select("attribute", "row_count"), "attribute").where(F.col("n") >= least)
    frequent = frequent.groupBy("attribute").agg(F.array_sort(F.collect_list("value")).alias("frequent_values"))
    return merged.withColumn("median_value", median).join(frequent, "attribute", "left").select(
        "attribute", "row_count", "missing_count", "estimated_distinct", "median_value",
        F.coalesce("frequent_values", F.array().cast("array<string>")).alias("frequent_values"),
    )
