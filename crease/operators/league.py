"""League tables from the match list: standings, head-to-head records, toss decisions, awards
and captains.

The match list may repeat a match; rows with one ``match_id`` are copies, so each match is taken
once. Team and player names compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import percent
from crease.operators.cleaning import valid_roster
from crease.operators.match_stats import innings_totals, team_per_innings
from crease.operators.quality import drop_repeated_rows


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One row per ``match_id``."""
    return matches.dropDuplicates(["match_id"])


def team_season_standings(matches: DataFrame) -> DataFrame:
    """Per (season_year, team): played, won, lost and without result. ``lost`` includes matches
    whose recorded winner is spelled differently from the team (for example in upper case)."""
    entries = distinct_matches(matches).select(
        "season_year",
        F.explode(F.array("team1", "team2")).alias("team"),
        "match_winner",
    )
    counted = entries.groupBy("season_year", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("match_winner") == F.col("team")).alias("won"),
        F.count_if(F.col("match_winner").isNull()).alias("no_result"),
    )
    return counted.select(
        "season_year",
        "team",
        "played",
        "won",
        (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"),
        "no_result",
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Per pair of teams (``team_a`` the smaller name in code-point order): matches, wins of
    each, no results, and other outcomes (a winner matching neither name)."""
    pairs = distinct_matches(matches).select(
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
        "match_winner",
    )
    winner = F.col("match_winner")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(winner == F.col("team_a")).alias("team_a_wins"),
        F.count_if(winner == F.col("team_b")).alias("team_b_wins"),
        F.count_if(winner.isNull()).alias("no_result"),
        F.count_if((winner != F.col("team_a")) & (winner != F.col("team_b"))).alias("other"),
    )


def toss_decision_summary(matches: DataFrame) -> DataFrame:
    """Per (season_year, toss_name): matches with that toss decision, how many the toss winner
    won, and that share in percent."""
    counted = (
        distinct_matches(matches)
        .where(F.col("toss_name").isNotNull())
        .groupBy("season_year", "toss_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("toss_winner") == F.col("match_winner")).alias("toss_winner_won"),
        )
    )
    return counted.withColumn("win_pct", percent("toss_winner_won", "matches"))


def player_of_match_awards(matches: DataFrame) -> DataFrame:
    """Player-of-the-match awards per (season_year, name); namesakes merge."""
    return (
        distinct_matches(matches)
        .where(F.col("manofmach").isNotNull())
        .groupBy("season_year", "manofmach")
        .agg(F.count(F.lit(1)).alias("awards"))
    )


def captain_records(roster: DataFrame) -> DataFrame:
    """Per captain (``role_desc`` Captain or CaptainKeeper): distinct matches captained, and
    those the team won."""
    per_match = (
        valid_roster(roster)
        .where(F.col("role_desc").isin("Captain", "CaptainKeeper"))
        .groupBy("player_id", "match_id")
        .agg(F.max(F.coalesce(F.col("isplayers_team_won"), F.lit(False))).alias("won"))
    )
    return per_match.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("won")).alias("wins"),
    )


def season_points_table(deliveries: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """League table per season with points and net run rate.

    ``points`` is 2 per win and 1 per match without result. ``net_run_rate`` is runs scored per
    over faced minus runs conceded per over bowled, over every innings the team batted or bowled in
    that season's matches (overs are legal balls / 6), rounded to 3 places; NULL before any ball.
    Teams in deliveries are resolved to names as the result check resolves them. A winner counts
    whatever its case and outer spaces, and a delivery row that is repeated exactly counts once.
    """
    keys = ["match_id", "innings_no"]
    deliveries = drop_repeated_rows(deliveries)
    plain = lambda name: F.upper(F.trim(name))
    winner = F.col("match_winner")
    for side in ("team1", "team2"):
        winner = F.when(plain("match_winner") == plain(side), F.col(side)).otherwise(winner)
    matches = matches.withColumn("match_winner", winner)
    seasons = distinct_matches(matches).select("match_id", "season_year")
    innings = (
        innings_totals(deliveries)
        .join(team_per_innings(deliveries, teams, "team_batting").withColumnRenamed("team", "batting"), keys)
        .join(team_per_innings(deliveries, teams, "team_bowling").withColumnRenamed("team", "bowling"), keys)
        .join(seasons, "match_id")
    )
    scored = innings.groupBy("season_year", F.col("batting").alias("team")).agg(
        F.sum("total_runs").alias("runs_for"), F.sum("legal_balls").alias("balls_faced")
    )
    conceded = innings.groupBy("season_year", F.col("bowling").alias("team")).agg(
        F.sum("total_runs").alias("runs_against"), F.sum("legal_balls").alias("balls_bowled")
    )
    rate_for = F.try_divide(F.col("runs_for") * 6, F.col("balls_faced"))
    rate_against = F.try_divide(F.col("runs_against") * 6, F.col("balls_bowled"))
    return (
        team_season_standings(matches)
        .join(scored, ["season_year", "team"], "left")
        .join(conceded, ["season_year", "team"], "left")
        .select(
            "season_year",
            "team",
            "played",
            "won",
            "lost",
            "no_result",
            (F.col("won") * 2 + F.col("no_result")).alias("points"),
            F.round(rate_for - rate_against, 3).alias("net_run_rate"),
        )
        .orderBy(F.asc("season_year"), F.desc("points"), F.desc_nulls_last("net_run_rate"), F.asc("team"))
    )
