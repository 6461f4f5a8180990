"""Reconcile the stored batting report with the deliveries that it is made from.

The report joins deliveries to matches, roster and players. A delivery without a partner in one of them is
lost, and one with several partners counts several times. Both are summed per season, so that every run
between the deliveries and the report has a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.cleaning import valid_roster
from crease.plans.jobs import PRESENTATION, REPORTS, zone_path
from crease.sources.raw import read_raw
from crease.sources.tables import read_table, write_table

FIGURES = ("delivered_runs", "reported_runs", "no_match_runs", "no_roster_runs", "no_player_runs", "repeated_runs")


def explain_runs(
    deliveries: DataFrame, matches: DataFrame, roster: DataFrame, players: DataFrame, report: DataFrame
) -> DataFrame:
    """One row per season of ``deliveries``: delivered and reported runs, and the runs lost or repeated.

    ``report`` holds ``season_year`` and ``total_runs``. Missing runs count as 0. Deliveries are summed
    per batter and match before any join, so no batter or match gathers its deliveries in one task.
    """

    def copies(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    match, batter = ["match_id", "season_year"], ["match_id", "season_year", "player_id"]
    joined = (
        deliveries.groupBy("match_id", F.col("season").alias("season_year"), F.col("striker").alias("player_id"))
        .agg(F.coalesce(F.sum("runs_scored"), F.lit(0)).alias("runs"))
        .join(copies(matches, match, "matches"), match, "left")
        .join(copies(valid_roster(roster), batter, "places"), batter, "left")
        .join(copies(players, ["player_id"], "entries"), "player_id", "left")
    )
    runs, none = F.col("runs"), F.lit(0)
    reason = (
        F.when(F.col("matches").isNull(), "no_match_runs")
        .when(F.col("places").isNull(), "no_roster_runs")
        .when(F.col("entries").isNull(), "no_player_runs")
        .otherwise("repeated_runs")
    )
    repeats = F.col("matches") * F.col("places") * F.col("entries") - 1
    lost = joined.withColumn("reason", reason).select(
        F.col("season_year").alias("season"),
        runs.alias("delivered_runs"),
        none.alias("reported_runs"),
        *(F.when(F.col("reason") == name, runs).otherwise(none).alias(name) for name in FIGURES[2:5]),
        F.when(F.col("reason") == "repeated_runs", runs * repeats).otherwise(none).alias("repeated_runs"),
        F.lit(True).alias("delivered"),
    )
    reported = report.select(
        F.col("season_year").alias("season"),
        *((F.col("total_runs") if name == "reported_runs" else none).alias(name) for name in FIGURES),
        F.lit(False).alias("delivered"),
    )
    sums = lost.unionByName(reported).groupBy("season").agg(
        *(F.coalesce(F.sum(name), none).cast("long").alias(name) for name in FIGURES), F.max("delivered").alias("delivered")
    )
    return sums.where("delivered").drop("delivered")


def reconcile_batting_report(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Publish the batting report of all seasons under ``root`` and reconcile it, as stored, with the deliveries."""
    raw = {
        name: read_raw(spark, source_dir, table)
        for name, table in (("deliveries", "ball_by_ball"), ("matches", "match_details"), ("player_matches", "player_match"), ("players", "player"))
    }
    batting = next(report for report in REPORTS if report.table_name == "report1")
    path = zone_path(root, PRESENTATION, batting.table_name)
    write_table(batting.compute(raw), path, "season_year", replace="table")
    stored = read_table(spark, path, batting.schema, "season_year")
    return explain_runs(raw["deliveries"], raw["matches"], raw["player_matches"], raw["players"], stored)
