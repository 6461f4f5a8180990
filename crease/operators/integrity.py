"""Integrity checks across the raw tables: broken references, placeholders, conflicting rows,
namesakes, spelling variants and team references.

Deliveries are always reduced to one row per referenced key before they meet another table, so
a batter or a match that holds a large share of all deliveries is one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import normalise_name
from crease.operators.cleaning import valid_roster
from crease.operators.league import distinct_matches
from crease.operators.match_stats import team_per_innings
from crease.operators.quality import split_repeated
from crease.sources.schemas import DELIVERY_KEY

PLAYER_ATTRIBUTES = ("player_name", "dob", "batting_hand", "bowling_skill", "country_name")


def namesake_players(players: DataFrame) -> DataFrame:
    """Names (exact text, NULL left out) held by two or more distinct player ids, with the ids."""
    ids = players.where(F.col("player_name").isNotNull()).select("player_name", "player_id").distinct()
    return (
        ids.groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("player_count"),
            F.array_sort(F.collect_list("player_id")).alias("player_ids"),
        )
        .where(F.col("player_count") >= 2)
    )


def _orphans(check: str, refs: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``refs`` (pre-counted in ``rows``) whose ``keys`` match no row of ``known``."""
    missing = refs.join(known, keys, "left_anti")
    return missing.agg(
        F.lit(check).alias("check_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count_distinct("match_id").alias("match_count"),
    )


def orphan_deliveries(deliveries: DataFrame, matches: DataFrame, roster: DataFrame) -> DataFrame:
    """Three rows: deliveries whose match is missing from the match list, and deliveries whose
    striker or bowler is not on that match's roster (a NULL player is not on it)."""
    on_roster = valid_roster(roster).select("match_id", "player_id").distinct()
    per_match = deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
    per_striker = deliveries.groupBy("match_id", F.col("striker").alias("player_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_bowler = deliveries.groupBy("match_id", F.col("bowler").alias("player_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        _orphans("match_missing", per_match, matches.select("match_id").distinct(), ["match_id"])
        .unionByName(_orphans("striker_not_on_roster", per_striker, on_roster, ["match_id", "player_id"]))
        .unionByName(_orphans("bowler_not_on_roster", per_bowler, on_roster, ["match_id", "player_id"]))
    )


def placeholder_roster_rows(roster: DataFrame) -> DataFrame:
    """Per season with placeholder rows (``player_match_sk = -1``): how many, and how many repeat
    the (match, player) of a real roster row."""
    keys = ["match_id", "player_id"]
    placeholders = roster.where(F.col("player_match_sk") == -1)
    # Real rows are reduced to the keys of placeholders first, so no task keeps the keys of a whole roster.
    shadowed = valid_roster(roster).select(keys).join(placeholders.select(keys).distinct(), keys, "left_semi")
    real = shadowed.distinct().withColumn("_real", F.lit(True))
    return (
        placeholders.join(real, keys, "left")
        .groupBy("season_year")
        .agg(
            F.count(F.lit(1)).alias("placeholder_rows"),
            F.count_if(F.coalesce(F.col("_real"), F.lit(False))).alias("shadowing_rows"),
        )
    )


def roster_player_mismatches(roster: DataFrame, players: DataFrame) -> DataFrame:
    """Per copied player attribute with mismatches: roster rows whose copy differs from the
    player list (exact text, NULL against a value differs), and the distinct players involved."""
    listed = players.dropDuplicates(["player_id"]).select(
        "player_id", *[F.col(a).alias(f"_p_{a}") for a in PLAYER_ATTRIBUTES]
    )
    # A player's many roster rows are counted first, so a player in every match is a few rows in the join.
    copies = valid_roster(roster).groupBy("player_id", *PLAYER_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_rows"))
    joined = copies.join(listed, "player_id")
    checks = F.array(
        *[
            F.struct(F.lit(a).alias("attribute"), (~F.col(a).eqNullSafe(F.col(f"_p_{a}"))).alias("differs"))
            for a in PLAYER_ATTRIBUTES
        ]
    )
    differing = (
        joined.select("player_id", "_rows", F.inline(checks))
        .where(F.col("differs"))
        .groupBy("attribute", "player_id")
        .agg(F.sum("_rows").alias("rows"))
    )
    return differing.groupBy("attribute").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("players"),
    )


def conflicting_delivery_keys(deliveries: DataFrame) -> DataFrame:
    """Delivery keys found in two or more distinct whole rows (such as later corrections): the
    number of distinct versions, all copies, and the distinct ``runs_scored`` values among them.
    Whole rows are compared only where the key may occur more than once."""
    keys = list(DELIVERY_KEY)
    suspects, _ = split_repeated(deliveries, keys)
    versions = suspects.groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").alias("copies"),
            F.array_sort(F.collect_set("runs_scored")).alias("runs_values"),
        )
        .where(F.col("versions") >= 2)
    )


def venue_name_variants(matches: DataFrame) -> DataFrame:
    """Venue spellings that share a normal form (lower case, letters, digits and single spaces):
    per normal form held by two or more spellings, the spellings in code-point order and the
    matches played under any of them."""
    spellings = (
        distinct_matches(matches)
        .where(F.col("venue_name").isNotNull())
        .groupBy("venue_name")
        .agg(F.count(F.lit(1)).alias("matches"))
        .withColumn("normal_name", normalise_name("venue_name"))
    )
    return (
        spellings.groupBy("normal_name")
        .agg(
            F.array_sort(F.collect_list("venue_name")).alias("spellings"),
            F.sum("matches").alias("matches"),
        )
        .where(F.size("spellings") >= 2)
    )


def team_reference_mapping(deliveries: DataFrame, teams: DataFrame) -> DataFrame:
    """Each distinct non-NULL ``team_batting`` / ``team_bowling`` value resolved to a team id:
    first as the id written in decimal, then as an exact team name, else NULL; with its rows."""
    counted = []
    for column in ("team_batting", "team_bowling"):
        counted.append(
            deliveries.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(column).alias("attribute"), "value", "row_count")
        )
    values = counted[0].unionByName(counted[1])
    by_id = teams.groupBy(F.col("team_id").cast(T.StringType()).alias("value")).agg(
        F.min("team_id").alias("_by_id")
    )
    by_name = teams.groupBy(F.col("team_name").alias("value")).agg(F.min("team_id").alias("_by_name"))
    return (
        values.join(by_id, "value", "left")
        .join(by_name, "value", "left")
        .select(
            "attribute",
            "value",
            F.coalesce(F.col("_by_id"), F.col("_by_name")).alias("team_id"),
            "row_count",
        )
    )


def match_result_consistency(deliveries: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Per match: the result the deliveries imply next to the recorded one.

    The side batting first wins by the difference in runs when it scored more; the side batting
    second wins by its wickets in hand (10 minus wickets lost) when it scored more; equal totals are
    a tie. Each delivery key counts once. Where its rows disagree on runs or dismissal, the largest
    value counts, and such a match, or one with unknown runs, is never called a mismatch.

    ``status`` is ``no_deliveries``, ``no_result`` (no recorded winner), ``tie`` (recorded or
    computed), ``consistent``, ``uncertain`` (not confirmed, but the deliveries are in doubt),
    ``winner_mismatch`` (winners differ, ignoring case and outer spaces) or ``margin_mismatch``
    (same winner, different kind or size of margin).
    """
    rows = F.count(F.lit(1))
    balls = deliveries.groupBy(*DELIVERY_KEY).agg(
        F.max("runs_scored").alias("bat"),
        F.max("extra_runs").alias("extra"),
        F.max("player_out").alias("player_out"),
        (
            (F.count("runs_scored") < rows)
            | (F.count("extra_runs") < rows)
            | ~F.count("player_out").isin(0, rows)
            | ~F.min("runs_scored").eqNullSafe(F.max("runs_scored"))
            | ~F.min("extra_runs").eqNullSafe(F.max("extra_runs"))
            | ~F.min("player_out").eqNullSafe(F.max("player_out"))
        ).alias("in_doubt"),
    )
    totals = balls.groupBy("match_id", "innings_no").agg(
        F.sum(F.coalesce("bat", F.lit(0)) + F.coalesce("extra", F.lit(0))).cast("long").alias("runs"),
        F.count("player_out").alias("wickets"),
        F.max("in_doubt").alias("in_doubt"),
    )
    batting = team_per_innings(deliveries, teams).withColumnRenamed("team", "batting_team")
    of_innings = lambda n, name: F.max(F.when(F.col("innings_no") == n, F.col(name)))
    per_match = (
        totals.join(batting, ["match_id", "innings_no"])
        .where(F.col("innings_no").isin(1, 2))
        .groupBy("match_id")
        .agg(
            *[
                of_innings(n, name).alias(f"innings{n}_{out}")
                for n in (1, 2)
                for name, out in (("runs", "runs"), ("wickets", "wickets"), ("batting_team", "team"))
            ],
            F.max("in_doubt").alias("in_doubt"),
        )
    )
    r1, r2 = F.col("innings1_runs"), F.col("innings2_runs")
    computed_winner = F.when(r1 > r2, F.col("innings1_team")).when(r2 > r1, F.col("innings2_team"))
    computed_type = F.when(r1 > r2, "runs").when(r2 > r1, "wickets").when(r1 == r2, "tie")
    computed_margin = F.when(r1 > r2, r1 - r2).when(r2 > r1, 10 - F.col("innings2_wickets"))
    recorded_type = (
        F.when(F.lower("win_type").isin("runs", "run"), "runs")
        .when(F.lower("win_type") == "wickets", "wickets")
        .when(F.lower("win_type") == "tie", "tie")
    )
    same_winner = F.lower(F.trim("match_winner")) == F.lower(F.trim(F.col("computed_winner")))
    same_winner = F.coalesce(same_winner, F.lit(False))
    same_margin = (recorded_type == F.col("computed_win_type")) & (F.col("win_margin") == F.col("computed_margin"))
    status = (
        F.when(F.col("innings1_runs").isNull() & F.col("innings2_runs").isNull(), "no_deliveries")
        .when(F.col("match_winner").isNull(), "no_result")
        .when(recorded_type == "tie", "tie")
        .when(same_winner & same_margin, "consistent")
        .when(F.col("in_doubt"), "uncertain")
        .when(F.col("computed_win_type") == "tie", "tie")
        .when(~same_winner, "winner_mismatch")
        .otherwise("margin_mismatch")
    )
    return (
        distinct_matches(matches)
        .select("match_id", "season_year", "match_winner", "win_type", "win_margin")
        .join(per_match, "match_id", "left")
        .withColumns(
            {
                "computed_winner": computed_winner,
                "computed_win_type": computed_type,
                "computed_margin": computed_margin.cast("long"),
            }
        )
        .withColumn("status", status)
        .select(
            "match_id",
            "season_year",
            "innings1_team",
            "innings1_runs",
            "innings2_team",
            "innings2_runs",
            "computed_winner",
            "match_winner",
            "computed_win_type",
            "win_type",
            "computed_margin",
            "win_margin",
            "status",
        )
    )
