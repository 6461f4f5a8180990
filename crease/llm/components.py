"""Connected components of a large graph, by repeated star operations on its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import work_dir


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around: larger ones (large star) or the others (small star)."""
    both = edges.union(edges.select("v", "u")) if large else edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(least, "u")
    if large:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
    return linked.where("u != v").distinct()


def components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``id, component`` for every node of ``edges(u, v)`` that is not the smallest of its component.

    Each round is stored in the shared working folder, so no round depends on an executor staying up.
    """
    spark, path = edges.sparkSession, work_dir(edges.sparkSession, "components")
    edges.select("u", "v").where("u != v").distinct().write.parquet(f"{path}/0")
    before = None
    for step in range(1, most_rounds + 1):
        _stars(_stars(spark.read.parquet(f"{path}/{step - 1}"), True), False).write.parquet(f"{path}/{step}")
        now = spark.read.parquet(f"{path}/{step}")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
