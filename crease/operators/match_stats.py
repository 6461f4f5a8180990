"""Statistics computed from the ball-by-ball deliveries.

Every delivery row counts as given - repeats and corrections included - and NULL numbers count as
0. Each statistic is a grouped aggregate that Spark reduces map-side before its shuffle; where two
grouped results meet, both are keyed the same way so the join reuses their partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import round_half_up_ratio

# Extra types that are not legal balls of an over.
WIDE = "wides"
NO_BALL = "noballs"


def _n(name: str) -> Column:
    """A numeric column with NULL read as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def _flag(name: str) -> Column:
    """A boolean column with NULL read as false."""
    return F.coalesce(F.col(name), F.lit(False))


def faced_ball() -> Column:
    """A ball the striker faced: anything but a wide (NULL extra type counts as a ball)."""
    return F.coalesce(F.col("extra_type") != WIDE, F.lit(True))


def legal_ball() -> Column:
    """A legal ball of the over: neither a wide nor a no-ball (NULL counts as legal)."""
    return F.coalesce(~F.col("extra_type").isin(WIDE, NO_BALL), F.lit(True))


def total_runs() -> Column:
    """Runs off the bat plus extras."""
    return _n("runs_scored") + _n("extra_runs")


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Per (match_id, innings_no): total runs, wickets (rows with ``player_out``), deliveries and
    legal balls."""
    return deliveries.groupBy("match_id", "innings_no").agg(
        F.sum(total_runs()).cast("long").alias("total_runs"),
        F.count("player_out").alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(legal_ball()).alias("legal_balls"),
    )


def batting_scorecard(deliveries: DataFrame) -> DataFrame:
    """Per (match_id, innings_no, striker): runs, balls faced, fours, sixes, and whether the
    batter was out in that innings (some row of the innings names him in ``player_out``)."""
    keys = ["match_id", "innings_no"]
    batting = (
        deliveries.where(F.col("striker").isNotNull())
        .groupBy(*keys, "striker")
        .agg(
            F.sum(_n("runs_scored")).cast("long").alias("runs"),
            F.count_if(faced_ball()).alias("balls_faced"),
            F.count_if(F.col("runs_scored") == 4).alias("fours"),
            F.count_if(F.col("runs_scored") == 6).alias("sixes"),
        )
    )
    outs = (
        deliveries.where(F.col("player_out").isNotNull())
        .groupBy(*keys, F.col("player_out").alias("striker"))
        .agg(F.lit(True).alias("dismissed"))
    )
    return batting.join(outs, [*keys, "striker"], "left").select(
        *keys,
        "striker",
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        F.coalesce(F.col("dismissed"), F.lit(False)).alias("dismissed"),
    )


def bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Per (match_id, innings_no, bowler): legal balls, overs bowled (distinct ``over_id``), runs
    conceded (off the bat plus wides and no-balls) and wickets (``bowler_wicket`` true)."""
    keys = ["match_id", "innings_no", "bowler"]
    per_over = (
        deliveries.where(F.col("bowler").isNotNull())
        .groupBy(*keys, "over_id")
        .agg(
            F.count_if(legal_ball()).alias("balls"),
            F.sum(_n("runs_scored") + _n("wides") + _n("noballs")).cast("long").alias("runs_conceded"),
            F.count_if(F.col("bowler_wicket")).alias("wickets"),
        )
    )
    return per_over.groupBy(*keys).agg(
        F.sum("balls").alias("balls"),
        F.count("over_id").alias("overs"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
    )


def innings_phase(over: Column) -> Column:
    """Phase of a T20 innings by over: powerplay 1-6, middle 7-15, death 16-20, else other."""
    return (
        F.when(over.between(1, 6), "powerplay")
        .when(over.between(7, 15), "middle")
        .when(over.between(16, 20), "death")
        .otherwise("other")
    )


def phase_scoring(deliveries: DataFrame) -> DataFrame:
    """Per (season, battingteam_sk, phase): runs with extras, deliveries, and run rate per over."""
    grouped = deliveries.groupBy("season", "battingteam_sk", innings_phase(F.col("over_id")).alias("phase")).agg(
        F.sum(total_runs()).cast("long").alias("runs"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return grouped.withColumn("run_rate", (F.col("runs") * 6 / F.col("deliveries")).cast("double"))


def dismissal_types(deliveries: DataFrame) -> DataFrame:
    """Dismissals per (season, out_type), exact text; ``Not Applicable`` and NULL are not outs."""
    return (
        deliveries.where(F.col("out_type").isNotNull() & (F.col("out_type") != "Not Applicable"))
        .groupBy("season", "out_type")
        .agg(F.count(F.lit(1)).alias("dismissals"))
    )


def extras_conceded(deliveries: DataFrame) -> DataFrame:
    """Extras per (season, bowlingteam_sk) by kind, and their total."""
    kinds = ["wides", "noballs", "byes", "legbyes", "penalty"]
    return deliveries.groupBy("season", "bowlingteam_sk").agg(
        *[F.sum(_n(k)).cast("long").alias(k) for k in kinds],
        F.sum(_n("extra_runs")).cast("long").alias("extras_total"),
    )


def boundary_counts(deliveries: DataFrame) -> DataFrame:
    """Fours and sixes per (season, striker), for batters with at least one boundary."""
    return (
        deliveries.where(F.col("striker").isNotNull() & F.col("runs_scored").isin(4, 6))
        .groupBy("season", "striker")
        .agg(
            F.count_if(F.col("runs_scored") == 4).alias("fours"),
            F.count_if(F.col("runs_scored") == 6).alias("sixes"),
        )
    )


def batter_vs_bowler(deliveries: DataFrame) -> DataFrame:
    """Per (striker, bowler): balls faced, runs off the bat, and dismissals of that striker
    credited to the bowler."""
    return (
        deliveries.where(F.col("striker").isNotNull() & F.col("bowler").isNotNull())
        .groupBy("striker", "bowler")
        .agg(
            F.count_if(faced_ball()).alias("balls"),
            F.sum(_n("runs_scored")).cast("long").alias("runs"),
            F.count_if(_flag("bowler_wicket") & (F.col("player_out") == F.col("striker"))).alias("dismissals"),
        )
    )


def career_batting(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Career record per batter: matches, innings, runs, balls faced, dismissals, strike rate
    (runs per 100 balls, half-up to 2 places) and highest innings score."""
    per_innings = (
        deliveries.where(F.col("striker").isNotNull())
        .groupBy(F.col("striker").alias("player_id"), "match_id", "innings_no")
        .agg(
            F.sum(_n("runs_scored")).cast("long").alias("runs"),
            F.count_if(faced_ball()).alias("balls_faced"),
        )
    )
    per_player = per_innings.groupBy("player_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").alias("runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.max("runs").alias("highest_score"),
    )
    outs = (
        deliveries.where(F.col("player_out").isNotNull())
        .groupBy(F.col("player_out").alias("player_id"))
        .agg(F.count(F.lit(1)).alias("dismissals"))
    )
    names = players.groupBy("player_id").agg(F.min("player_name").alias("player_name"))
    return (
        per_player.join(outs, "player_id", "left")
        .join(names, "player_id", "left")
        .select(
            "player_id",
            "player_name",
            "matches",
            "innings",
            "runs",
            "balls_faced",
            F.coalesce(F.col("dismissals"), F.lit(0)).cast("long").alias("dismissals"),
            round_half_up_ratio(F.col("runs") * 100, F.col("balls_faced")).alias("strike_rate"),
            "highest_score",
        )
    )


def wicketkeeper_dismissals(deliveries: DataFrame) -> DataFrame:
    """Per (season, fielders): catches taken as keeper and stumpings, where either is non-zero."""
    return (
        deliveries.where(F.col("fielders").isNotNull())
        .groupBy("season", "fielders")
        .agg(
            F.count_if(_flag("caught") & _flag("keeper_catch")).alias("keeper_catches"),
            F.count_if(_flag("stumped")).alias("stumpings"),
        )
        .where((F.col("keeper_catches") > 0) | (F.col("stumpings") > 0))
    )


def batting_partnerships(deliveries: DataFrame) -> DataFrame:
    """Partnerships: maximal runs of consecutive deliveries of one innings (ordered by over_id,
    ball_id, striker, non_striker) shared by the same unordered pair of batters, NULL a value.

    Rows that tie on the whole ordering (repeats) are first collapsed into one, with their runs
    and row count, so the order is total and the numbering cannot depend on how ties fall. The
    window is partitioned by innings, so each task holds a few hundred rows at most and the work
    spreads over every match.
    """
    order_keys = ["over_id", "ball_id", "striker", "non_striker"]
    steps = deliveries.groupBy("match_id", "innings_no", *order_keys).agg(
        F.sum(total_runs()).cast("long").alias("runs"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    striker, partner = F.col("striker"), F.col("non_striker")
    either_null = striker.isNull() | partner.isNull()
    batter_a = F.when(~either_null, F.least(striker, partner))
    batter_b = F.when(striker.isNull(), partner).when(partner.isNull(), striker).otherwise(F.greatest(striker, partner))
    paired = steps.withColumns({"batter_a": batter_a, "batter_b": batter_b})
    innings = Window.partitionBy("match_id", "innings_no").orderBy(*order_keys)
    same_pair = F.lag("batter_a").over(innings).eqNullSafe(F.col("batter_a")) & F.lag("batter_b").over(
        innings
    ).eqNullSafe(F.col("batter_b"))
    first_row = F.row_number().over(innings) == 1
    starts = paired.withColumn("_starts", F.when(first_row | ~same_pair, 1).otherwise(0))
    numbered = starts.withColumn(
        "partnership_no", F.sum("_starts").over(innings.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("match_id", "innings_no", "partnership_no").agg(
        F.first("batter_a").alias("batter_a"),
        F.first("batter_b").alias("batter_b"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("deliveries").cast("long").alias("deliveries"),
    ).select(
        "match_id",
        "innings_no",
        F.col("partnership_no").cast("int").alias("partnership_no"),
        "batter_a",
        "batter_b",
        "runs",
        "deliveries",
    )


def team_per_innings(deliveries: DataFrame, teams: DataFrame, column: str = "team_batting") -> DataFrame:
    """``(match_id, innings_no, team)``: the team named most often by the innings' references in
    ``column`` (``team_batting`` or ``team_bowling``), each resolved to a team name - id text
    first, then exact name, else the text as it stands."""
    refs = deliveries.groupBy("match_id", "innings_no", F.col(column).alias("ref")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    by_id = teams.groupBy(F.col("team_id").cast(T.StringType()).alias("ref")).agg(F.min("team_name").alias("_by_id"))
    by_name = teams.groupBy(F.col("team_name").alias("ref")).agg(F.min("team_name").alias("_by_name"))
    resolved = (
        refs.join(by_id, "ref", "left")
        .join(by_name, "ref", "left")
        .withColumn("_team", F.coalesce("_by_id", "_by_name", "ref"))
        .groupBy("match_id", "innings_no", "_team")
        .agg(F.sum("_rows").alias("_rows"))
    )
    return resolved.groupBy("match_id", "innings_no").agg(
        F.max(F.struct(F.col("_rows"), F.col("_team"))).getField("_team").alias("team")
    )


def batting_survival(deliveries: DataFrame) -> DataFrame:
    """Per striker and score at which an innings ended out: the chance of batting on past it.

    The product-limit estimate: an innings that was not ended by a dismissal counts as at risk up to its
    score and then leaves, instead of passing for a low score.
    """
    innings = ["match_id", "innings_no"]
    scores = deliveries.where("striker IS NOT NULL").groupBy(*innings, "striker").agg(F.sum(_n("runs_scored")).cast("long").alias("score"))
    outs = deliveries.where("player_out IS NOT NULL").select(*innings, F.col("player_out").alias("striker")).distinct()
    ended = scores.join(outs.withColumn("out", F.lit(1)), [*innings, "striker"], "left")
    per_score = ended.groupBy("striker", "score").agg(F.count(F.lit(1)).alias("innings"), F.count("out").alias("dismissals"))
    by_score = Window.partitionBy("striker").orderBy("score")
    at_risk = F.sum("innings").over(by_score.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    per_score = per_score.withColumn("at_risk", at_risk)
    stays = F.product(1 - F.col("dismissals") / F.col("at_risk")).over(by_score.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_score.withColumn("survival", stays).where("dismissals > 0").select("striker", "score", "at_risk", "dismissals", "survival")
