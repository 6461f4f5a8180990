"""Curated tables for analysts: all seasons, real dates, team ids, and no columns known to be unreliable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import month_first_to_date
from crease.operators import cleaning
from crease.plans.jobs import zone_path
from crease.sources.raw import read_raw_tables
from crease.sources.tables import write_table

DISMISSAL_FLAGS = (
    "caught", "bowled", "run_out", "lbw", "retired_hurt", "stumped", "caught_and_bowled", "hit_wicket",
    "obstructingfeild", "bowler_wicket", "keeper_catch",
)
UNRELIABLE_ROSTER_COLUMNS = (
    "playermatch_key", "is_manofthematch", "isplayers_team_won", "batting_status", "bowling_status",
)


def _curate_players(players: DataFrame) -> DataFrame:
    skill = F.when(F.upper("bowling_skill") != "N/A", F.col("bowling_skill"))
    return cleaning.clean_players(players, dates="date").withColumn("bowling_skill", skill)


def curate_deliveries(deliveries: DataFrame, teams: DataFrame) -> DataFrame:
    """Deliveries with a real ``match_date``, team ids for team references, and no dismissal flags.

    A reference is a team id in decimal, else an exact team name (the smallest id if several), else
    NULL. Every row stays, repeats and corrections included.
    """
    by_id = teams.select(F.col("team_id").cast("string").alias("ref"), "team_id", F.lit(0).alias("rank"))
    by_name = teams.select(F.col("team_name").alias("ref"), "team_id", F.lit(1).alias("rank"))
    known = by_id.union(by_name).groupBy("ref").agg(F.min(F.struct("rank", "team_id")).getField("team_id").alias("known_id"))
    columns = [c for c in deliveries.columns if c not in DISMISSAL_FLAGS]
    out = deliveries.select(columns).withColumn("match_date", month_first_to_date("match_date"))
    for side in ("team_batting", "team_bowling"):
        out = out.join(known, F.col(side) == F.col("ref"), "left").withColumn(side, F.col("known_id")).select(columns)
    return out


def curate_league_tables(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Store curated players, matches, rosters and deliveries under ``root`` and return the stored deliveries."""
    raw = read_raw_tables(spark, source_dir, fmt)
    matches = raw["match_details"].withColumn("match_date", month_first_to_date("match_date")).drop("win_type")
    rosters = _curate_players(cleaning.valid_roster(raw["player_match"])).drop(*UNRELIABLE_ROSTER_COLUMNS)
    write_table(_curate_players(raw["player"]), zone_path(root, "curated", "players"))
    write_table(matches, zone_path(root, "curated", "matches"))
    write_table(rosters, zone_path(root, "curated", "rosters"))
    write_table(curate_deliveries(raw["ball_by_ball"], raw["team"]), zone_path(root, "curated", "deliveries"))
    return spark.read.parquet(zone_path(root, "curated", "deliveries"))
