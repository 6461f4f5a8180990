"""The five season reports, plus runs per batter for every season at once.

Semantics follow the league's report definitions: every join is inner, unmatched deliveries drop
out, and every matching combination counts, so a repeated match, roster or player row counts a
delivery again. Groups are keyed by the player's name as exact text (namesakes merge).

Plan shape. Deliveries are the fact table and dwarf everything else, so each report first
aggregates them to one row per (match, player) - a partial aggregate that runs map-side before any
shuffle - and only then joins the roster, match and player tables. Joining pre-aggregated rows and
multiplying by the number of matching dimension rows gives exactly the sums and counts of the
row-by-row join. It also keeps a batter who faces a large share of all deliveries from landing in
one join task: after the first aggregate he is one row per match. The join strategy is left to the
optimizer and adaptive execution, which broadcast a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.cleaning import check_season, valid_roster


def _copies(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number of rows per key: how many times each key multiplies a delivery in a join."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _season_deliveries(deliveries: DataFrame, season: int | None) -> DataFrame:
    """Deliveries of one season or of all, with the season named as in the other tables."""
    chosen = deliveries if season is None else deliveries.where(F.col("season") == season)
    return chosen.withColumnRenamed("season", "season_year")


def _season_matches(matches: DataFrame, season: int | None) -> DataFrame:
    return matches if season is None else matches.where(F.col("season_year") == season)


def _season_roster(roster: DataFrame, season: int | None) -> DataFrame:
    roster = valid_roster(roster)
    return roster if season is None else roster.where(F.col("season_year") == season)


def runs_by_batter(
    deliveries: DataFrame,
    matches: DataFrame,
    roster: DataFrame,
    players: DataFrame,
    season: int | None = None,
    same_season: bool = False,
) -> DataFrame:
    """Runs off the bat per (player_name, season_year of the match), unsorted.

    ``total_runs`` is the sum of non-NULL ``runs_scored`` over every matching combination of
    delivery, match, roster row and player row; NULL when all are NULL. With ``same_season`` the three
    must also agree on the season, as they do in a report of one season.
    """
    match_keys = ["match_id", "season_year"] if same_season else ["match_id"]
    per_batter_match = (
        _season_deliveries(deliveries, season)
        .groupBy(*match_keys, F.col("striker").alias("player_id"))
        .agg(F.sum("runs_scored").alias("runs"))
    )
    match_rows = _copies(_season_matches(matches, season), ["match_id", "season_year"], "match_copies")
    roster_rows = _copies(_season_roster(roster, season), [*match_keys, "player_id"], "roster_copies")
    player_rows = _copies(players, ["player_id", "player_name"], "player_copies")

    per_player = (
        per_batter_match.join(roster_rows, [*match_keys, "player_id"])
        .join(match_rows, match_keys)
        .groupBy("player_id", "season_year")
        .agg(F.sum(F.col("runs") * F.col("match_copies") * F.col("roster_copies")).alias("runs"))
    )
    return (
        per_player.join(player_rows, "player_id")
        .groupBy("player_name", "season_year")
        .agg(F.sum(F.col("runs") * F.col("player_copies")).alias("total_runs"))
    )


def top_scoring_batsmen(
    deliveries: DataFrame, matches: DataFrame, roster: DataFrame, players: DataFrame, season: int = 2008
) -> DataFrame:
    """Report 1: total runs off the bat per batter name in one season, highest first."""
    season = check_season(season)
    return (
        runs_by_batter(deliveries, matches, roster, players, season)
        .select("player_name", F.lit(season).alias("season_year"), "total_runs")
        .orderBy(F.desc("total_runs"), F.asc("player_name"))
    )


def top_scoring_batsmen_all_seasons(
    deliveries: DataFrame, matches: DataFrame, roster: DataFrame, players: DataFrame
) -> DataFrame:
    """Runs off the bat per batter name and season, every season in one pass."""
    return (
        runs_by_batter(deliveries, matches, roster, players)
        .select("player_name", "season_year", "total_runs")
        .orderBy(F.asc("season_year"), F.desc("total_runs"), F.asc("player_name"))
    )


def bowler_economy_by_season(
    deliveries: DataFrame,
    roster: DataFrame,
    players: DataFrame,
    season: int | None = None,
    last_over: int = 6,
    min_balls: int = 1,
) -> DataFrame:
    """The rows of :func:`powerplay_bowler_economy` for one season or all, unsorted."""
    per_bowler_match = (
        _season_deliveries(deliveries, season)
        .where(F.col("over_id") <= last_over)
        .groupBy("season_year", "match_id", F.col("bowler").alias("player_id"))
        .agg(
            F.sum("runs_scored").alias("runs"),
            F.count("runs_scored").alias("scored_balls"),
            F.count("bowler_wicket").alias("flags"),
            F.count_if(F.col("bowler_wicket")).alias("wickets"),
            F.count(F.lit(1)).alias("balls"),
        )
    )
    roster_rows = _copies(_season_roster(roster, season), ["season_year", "match_id", "player_id"], "roster_copies")
    player_rows = _copies(players, ["player_id", "player_name"], "player_copies")
    measures = ["runs", "scored_balls", "flags", "wickets", "balls"]

    per_player = (
        per_bowler_match.join(roster_rows, ["season_year", "match_id", "player_id"])
        .groupBy("season_year", "player_id")
        .agg(*[F.sum(F.col(m) * F.col("roster_copies")).alias(m) for m in measures])
    )
    per_name = (
        per_player.join(player_rows, "player_id")
        .groupBy("season_year", "player_name")
        .agg(*[F.sum(F.col(m) * F.col("player_copies")).alias(m) for m in measures])
        .where(F.col("balls") >= min_balls)
    )
    return per_name.select(
        "player_name",
        F.try_divide(F.col("runs"), F.col("scored_balls")).cast("double").alias("avg_runs_per_ball"),
        F.col("flags").alias("total_wickets"),
        "season_year",
        F.col("wickets").alias("wickets_taken"),
    )


def powerplay_bowler_economy(
    deliveries: DataFrame,
    roster: DataFrame,
    players: DataFrame,
    season: int,
    last_over: int = 6,
    min_balls: int = 1,
) -> DataFrame:
    """Report 2: runs per ball and wicket counts per bowler name in overs 1 to ``last_over``.

    ``total_wickets`` counts non-NULL ``bowler_wicket`` flags, true or false - deliveries with a
    recorded flag, kept for continuity with earlier reports; ``wickets_taken`` counts the true
    ones. Names bowling fewer than ``min_balls`` deliveries are left out. Matches are not used.
    """
    found = bowler_economy_by_season(deliveries, roster, players, check_season(season), last_over, min_balls)
    return found.orderBy(F.asc("avg_runs_per_ball"), F.desc("total_wickets"), F.asc("player_name"))


def toss_impact_by_season(matches: DataFrame, season: int | None = None) -> DataFrame:
    """The rows of :func:`toss_impact` for one season or all, unsorted."""
    return (
        _season_matches(matches, season)
        .where(F.col("toss_name").isNotNull())
        .select(
            "match_id",
            "toss_winner",
            "toss_name",
            "match_winner",
            F.when(F.col("toss_winner") == F.col("match_winner"), "Won").otherwise("Lost").alias("match_outcome"),
            "season_year",
        )
    )


def toss_impact(matches: DataFrame, season: int) -> DataFrame:
    """Report 3: per match with a toss decision, ``Won`` when the toss winner won the match.

    A match without a winner is ``Lost``; ``match_winner`` is kept so readers can tell the two
    apart. Names compare as exact text.
    """
    return toss_impact_by_season(matches, check_season(season)).orderBy("match_id")


def runs_in_wins_by_season(
    deliveries: DataFrame, roster: DataFrame, players: DataFrame, matches: DataFrame, season: int | None = None
) -> DataFrame:
    """The rows of :func:`average_runs_in_wins` for one season or all, unsorted."""
    match_keys = ["season_year", "match_id"]
    per_batter_match = (
        _season_deliveries(deliveries, season)
        .groupBy(*match_keys, F.col("striker").alias("player_id"))
        .agg(
            F.sum("runs_scored").alias("runs"),
            F.count("runs_scored").alias("scored_balls"),
            F.count(F.lit(1)).alias("balls"),
        )
    )
    roster_rows = _copies(_season_roster(roster, season), [*match_keys, "player_id", "player_team"], "roster_copies")
    match_rows = _copies(_season_matches(matches, season), [*match_keys, "match_winner"], "match_copies")
    player_rows = _copies(players, ["player_id", "player_name"], "player_copies")
    measures = ["runs", "scored_balls", "balls"]

    # Only the winners' roster meets the deliveries, and the result is summed once, by name: a sum by player and
    # match would keep nearly every row in memory to merge next to none.
    winners = roster_rows.join(
        match_rows.withColumnRenamed("match_winner", "player_team"), [*match_keys, "player_team"]
    ).select(*match_keys, "player_id", (F.col("roster_copies") * F.col("match_copies")).alias("copies"))
    per_name_match = (
        per_batter_match.join(winners, [*match_keys, "player_id"])
        .join(player_rows, "player_id")
        .groupBy("player_name", *match_keys)
        .agg(*[F.sum(F.col(m) * F.col("copies") * F.col("player_copies")).alias(m) for m in measures])
    )
    return (
        per_name_match.groupBy("player_name", "season_year")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("scored_balls").alias("scored_balls"),
            F.sum("balls").alias("innings_played"),
            F.count(F.lit(1)).alias("matches_batted"),
        )
        .select(
            "player_name",
            F.try_divide(F.col("runs"), F.col("scored_balls")).cast("double").alias("avg_runs_in_wins"),
            "innings_played",
            "season_year",
            "matches_batted",
        )
    )


def average_runs_in_wins(
    deliveries: DataFrame, roster: DataFrame, players: DataFrame, matches: DataFrame, season: int
) -> DataFrame:
    """Report 4: mean runs per ball faced per batter name, in matches the batter's team won.

    ``innings_played`` is the number of deliveries faced (kept for continuity); ``matches_batted``
    is the number of distinct matches. Sorted worst first.
    """
    found = runs_in_wins_by_season(deliveries, roster, players, matches, check_season(season))
    return found.orderBy(F.asc("avg_runs_in_wins"), F.asc("player_name"))


def venue_scores_by_season(deliveries: DataFrame, matches: DataFrame, season: int | None = None) -> DataFrame:
    """The rows of :func:`scores_by_venue` for one season or all, unsorted."""
    match_keys = ["season_year", "match_id"]
    per_match = _season_deliveries(deliveries, season).groupBy(*match_keys).agg(F.sum("runs_scored").alias("runs"))
    match_rows = _copies(_season_matches(matches, season), [*match_keys, "venue_name"], "match_copies")
    scores = per_match.join(match_rows, match_keys).withColumn("score", F.col("runs") * F.col("match_copies"))
    return (
        scores.groupBy("venue_name", "season_year")
        .agg(F.avg("score").alias("average_score"), F.max("score").alias("highest_score"))
        .select("venue_name", "average_score", "highest_score", "season_year")
    )


def scores_by_venue(deliveries: DataFrame, matches: DataFrame, season: int) -> DataFrame:
    """Report 5: mean and highest match score per venue, from runs off the bat.

    A match score adds up all its innings. Matches without deliveries do not count.
    """
    found = venue_scores_by_season(deliveries, matches, check_season(season))
    return found.orderBy(F.desc("average_score"), F.asc("venue_name"))
