"""Predictive models trained with Spark ML and scored on held-out seasons.

* Match winner: from pre-match facts - the two teams, the venue, who won the toss and what they
  chose - the chance that ``team1`` wins.
* Wicket on a delivery: from the match situation - innings, over, ball, batting position, runs and
  wickets of the innings before the delivery - the chance that a batter is out on it.
* Innings total: from the runs of the first six overs, the runs of the whole innings. Each season is
  forecast by a line fitted on the seasons before it.
* Chase: after each over of the second innings, the chance that the chasing side wins, from how such
  chases ended in the seasons before.

The first two hold out the latest seasons: the model is fitted on earlier seasons only and every metric is
computed on the held-out ones, per season, as grouped aggregates over the scored rows. Logistic
regression in Spark ML fits by aggregating gradients over the partitions, so training scales with
the cluster; the feature table is stored once, and both fitting and scoring read it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.league import distinct_matches
from crease.operators.match_stats import innings_phase, total_runs
from crease.session import work_dir

EPSILON = 1e-15
PRIOR_CHASES = 20.0


def _latest_seasons(df: DataFrame, column: str, count: int) -> list[int]:
    """The ``count`` latest seasons present (a handful of values, read on the driver)."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(F.desc(column)).limit(count)
    return sorted(r[0] for r in rows.collect())


def _held_out_seasons(df: DataFrame, column: str, count: int) -> list[int]:
    """The ``count`` latest seasons, provided that an earlier one is left to learn from."""
    seasons = _latest_seasons(df, column, count + 1)
    if len(seasons) <= count:
        raise ValueError(f"{count} held-out seasons need an earlier one to learn from; found {seasons}")
    return seasons[1:]


def _stored(features: DataFrame, purpose: str) -> DataFrame:
    """``features``, stored in the shared working folder so that they are computed once for fitting and scoring."""
    path = work_dir(features.sparkSession, purpose)
    features.write.parquet(path)
    return features.sparkSession.read.parquet(path)


def _log_loss(label: Column, p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1 - EPSILON))
    return -(label * F.log(p) + (1 - label) * F.log(1 - p))


def _categorical_pipeline(
    categorical: list[str], numeric: list[str], label: str, weight: str | None = None
) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    if weight:
        model = model.setWeightCol(weight)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _same_name(a: Column, b: Column) -> Column:
    return F.lower(F.trim(a)) == F.lower(F.trim(b))


def match_winner_features(matches: DataFrame) -> DataFrame:
    """One row per decided match (winner is one of the two teams, ignoring case and outer spaces):
    pre-match facts and the label ``team1_won``."""
    decided = distinct_matches(matches).where(
        _same_name(F.col("match_winner"), F.col("team1")) | _same_name(F.col("match_winner"), F.col("team2"))
    )
    return decided.select(
        "match_id",
        "season_year",
        "team1",
        "team2",
        F.coalesce("venue_name", F.lit("")).alias("venue"),
        F.coalesce("toss_name", F.lit("")).alias("toss_choice"),
        F.coalesce(_same_name(F.col("toss_winner"), F.col("team1")), F.lit(False)).cast("double").alias("team1_won_toss"),
        _same_name(F.col("match_winner"), F.col("team1")).cast("double").alias("team1_won"),
    )


def match_winner_model(matches: DataFrame, holdout_seasons: int = 2) -> DataFrame:
    """Fit on all but the latest ``holdout_seasons`` seasons; per held-out season: matches,
    accuracy, log loss, and the accuracy of the baseline 'the toss winner wins'."""
    features = _stored(match_winner_features(matches), "match-winner")
    held_out = _held_out_seasons(features, "season_year", holdout_seasons)
    train = features.where(~F.col("season_year").isin(held_out))
    test = features.where(F.col("season_year").isin(held_out))
    pipeline = _categorical_pipeline(["team1", "team2", "venue", "toss_choice"], ["team1_won_toss"], "team1_won")
    fitted = pipeline.fit(train)
    scored = fitted.transform(test)
    p = vector_to_array("probability")[1]
    return (
        scored.select("season_year", "team1_won", "team1_won_toss", p.alias("p"))
        .groupBy("season_year")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg(((F.col("p") >= 0.5).cast("double") == F.col("team1_won")).cast("double")).alias("accuracy"),
            F.avg(_log_loss(F.col("team1_won"), F.col("p"))).alias("log_loss"),
            F.avg((F.col("team1_won_toss") == F.col("team1_won")).cast("double")).alias("toss_baseline_accuracy"),
        )
    )


def wicket_features(deliveries: DataFrame) -> DataFrame:
    """One row per distinct delivery with its match situation, the label ``wicket`` (a batter is
    out) and ``weight``, the number of rows it stands for.

    Identical deliveries are collapsed first, so the running runs and wickets of the innings
    (ordered by over and ball) are computed over distinct deliveries - a window group is at most
    the few hundred deliveries of one innings however many copies arrive - and repeats keep their
    weight in the fit.
    """
    keys = [
        "season", "match_id", "innings_no", "over_id", "ball_id", "striker", "non_striker",
        "striker_batting_position", "runs_scored", "extra_runs", "player_out",
    ]
    steps = deliveries.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    innings = Window.partitionBy("match_id", "innings_no").orderBy(
        "over_id", "ball_id", "striker", "non_striker", "runs_scored", "extra_runs", "player_out"
    )
    before = innings.rowsBetween(Window.unboundedPreceding, -1)
    wicket = F.col("player_out").isNotNull().cast("double")
    return steps.select(
        "season",
        F.col("innings_no").cast("double").alias("innings"),
        F.col("over_id").cast("double").alias("over"),
        F.col("ball_id").cast("double").alias("ball"),
        F.coalesce(F.col("striker_batting_position"), F.lit(0)).cast("double").alias("batting_position"),
        innings_phase(F.col("over_id")).alias("phase"),
        F.coalesce(F.sum(total_runs() * F.col("weight")).over(before), F.lit(0)).cast("double").alias("runs_before"),
        F.coalesce(F.sum(wicket * F.col("weight")).over(before), F.lit(0.0)).alias("wickets_before"),
        wicket.alias("wicket"),
        "weight",
    ).where(F.col("season").isNotNull())


def wicket_probability_model(deliveries: DataFrame, holdout_seasons: int = 2) -> DataFrame:
    """Fit on all but the latest ``holdout_seasons`` seasons; per held-out season and phase of the
    innings: deliveries, observed wicket rate, mean predicted chance and log loss.

    Deliveries in the same situation with the same outcome are one row with their summed weight. The
    fit is the same, and what it passes over is bounded by the situations that can occur.
    """
    each = wicket_features(deliveries)
    situation = [c for c in each.columns if c != "weight"]
    features = _stored(each.groupBy(*situation).agg(F.sum("weight").alias("weight")), "wicket-probability")
    held_out = _held_out_seasons(features, "season", holdout_seasons)
    train = features.where(~F.col("season").isin(held_out))
    test = features.where(F.col("season").isin(held_out))
    pipeline = _categorical_pipeline(
        ["phase"], ["innings", "over", "ball", "batting_position", "runs_before", "wickets_before"], "wicket", "weight"
    )
    fitted = pipeline.fit(train)
    scored = fitted.transform(test)
    p = vector_to_array("probability")[1]
    return (
        scored.select("season", "phase", "wicket", "weight", p.alias("p"))
        .groupBy("season", "phase")
        .agg(
            F.sum("weight").cast("long").alias("deliveries"),
            (F.sum(F.col("wicket") * F.col("weight")) / F.sum("weight")).alias("observed_wicket_rate"),
            (F.sum(F.col("p") * F.col("weight")) / F.sum("weight")).alias("predicted_wicket_rate"),
            (F.sum(_log_loss(F.col("wicket"), F.col("p")) * F.col("weight")) / F.sum("weight")).alias("log_loss"),
        )
    )


def innings_total_forecast(deliveries: DataFrame) -> DataFrame:
    """Forecast each innings' final total from its powerplay runs, knowing earlier seasons only.

    The forecast is the least-squares line of final totals over powerplay runs, fitted on all innings
    of earlier seasons; ``baseline_total`` is their mean final total. A line needs only five sums per
    season, so every season gets its own fit from one pass over the deliveries. Innings without a
    delivery in the first six overs or without one beyond are left out, as is the first season. Every
    delivery row counts, and NULL numbers count as 0.
    """
    runs = F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))
    early = F.col("over_id") <= 6
    innings = (
        deliveries.groupBy("season", "match_id", "innings_no")
        .agg(
            F.sum(F.when(early, runs)).cast("long").alias("powerplay_runs"),
            F.sum(runs).cast("long").alias("final_total"),
            F.count_if(~early).alias("later_rows"),
        )
        .where("powerplay_runs IS NOT NULL AND later_rows > 0")
    )
    x, y = F.col("powerplay_runs").cast("double"), F.col("final_total").cast("double")
    sums = {"n": F.count(F.lit(1)), "x": F.sum(x), "y": F.sum(y), "xx": F.sum(x * x), "xy": F.sum(x * y)}
    seasons = innings.groupBy("season").agg(*[total.alias(name) for name, total in sums.items()])
    # One row per season, so a window over all of them stays tiny.
    earlier = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    known = seasons.select("season", *[F.sum(name).over(earlier).alias(name) for name in sums]).where("n > 0")
    spread = F.expr("n * xx - x * x")
    slope = F.when(spread > 0, F.expr("n * xy - x * y") / spread).otherwise(0.0)
    lines = known.select("season", (F.col("x") / F.col("n")).alias("mean_x"), (F.col("y") / F.col("n")).alias("baseline_total"), slope.alias("slope"))
    return innings.join(F.broadcast(lines), "season").select(
        "season",
        "match_id",
        "innings_no",
        "powerplay_runs",
        "final_total",
        "baseline_total",
        (F.col("baseline_total") + F.col("slope") * (F.col("powerplay_runs") - F.col("mean_x"))).alias("predicted_total"),
    )


def chase_win_probability(deliveries: DataFrame) -> DataFrame:
    """After each over of a chase, the chance that it is won, knowing earlier seasons only.

    A chase is a match with rows in both innings, won if the second has more runs. The chance is the
    share of won chases among those of earlier seasons that stood alike after the same over: by the part
    of the target still needed, in twentieths, and by wickets lost, in pairs. Where few stood alike,
    the share is drawn towards that of all with this part needed, and this one towards the share of all
    earlier chases, ``baseline_probability``; each counts as ``PRIOR_CHASES`` chases. Once the target is
    reached, the chance is 1. The shares need only counts per season, so all seasons are forecast in one
    pass. The first season with a chase is left out. Repeated rows count, and NULL numbers count as 0.
    """
    runs = F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))
    chasing = F.col("innings_no") == 2
    overs = deliveries.where(F.col("innings_no").isin(1, 2)).groupBy("season", "match_id", "over_id").agg(
        F.sum(F.when(~chasing, runs)).alias("set_runs"),
        F.sum(F.when(chasing, runs)).alias("made_runs"),
        F.count_if(chasing & F.col("player_out").isNotNull()).alias("wickets"),
    )
    match = Window.partitionBy("season", "match_id")
    so_far = match.orderBy("over_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        overs.select(
            "season",
            "match_id",
            "over_id",
            "made_runs",
            (F.sum("set_runs").over(match) + 1).alias("target"),
            F.sum("made_runs").over(match).alias("chased"),
            F.sum("made_runs").over(so_far).alias("made"),
            F.sum("wickets").over(so_far).alias("lost"),
            (F.col("over_id") == F.min(F.when(F.col("made_runs").isNotNull(), F.col("over_id"))).over(match)).alias("opening"),
        )
        .where("target IS NOT NULL AND made_runs IS NOT NULL")
        .select(
            "season",
            "match_id",
            "over_id",
            (F.col("target") - F.col("made")).cast("long").alias("runs_needed"),
            (F.col("chased") >= F.col("target")).alias("chase_won"),
            F.ceil(20 * F.greatest(F.col("target") - F.col("made"), F.lit(0)) / F.greatest("target", F.lit(1))).alias("part_needed"),
            F.floor(F.least("lost", F.lit(10)) / 2).alias("wicket_pairs"),
            "opening",
        )
    )
    alike = ["over_id", "part_needed", "wicket_pairs"]
    counts = states.groupBy("season", *alike).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("chase_won").alias("won"),
        F.count_if("opening").alias("chases"),
        F.count_if(F.col("opening") & F.col("chase_won")).alias("won_chases"),
    )

    def earlier(name: str, *keys: str) -> Column:
        before = Window.partitionBy(*keys).orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(before), F.lit(0))

    # One row per season, so a window over all of them stays tiny.
    seasons = counts.groupBy("season").agg(F.sum("chases").alias("chases"), F.sum("won_chases").alias("won_chases"))
    known = seasons.select("season", earlier("chases").alias("chases"), earlier("won_chases").alias("won_chases")).where("chases > 0")
    baselines = known.select("season", (F.col("won_chases") / F.col("chases")).alias("baseline_probability"))
    shares = counts.select(
        "season",
        *alike,
        earlier("n", *alike).alias("n"),
        earlier("won", *alike).alias("won"),
        earlier("n", *alike[:2]).alias("wider_n"),
        earlier("won", *alike[:2]).alias("wider_won"),
    )
    wider = (F.col("wider_won") + PRIOR_CHASES * F.col("baseline_probability")) / (F.col("wider_n") + PRIOR_CHASES)
    share = (F.col("won") + PRIOR_CHASES * wider) / (F.col("n") + PRIOR_CHASES)
    return states.join(shares, ["season", *alike]).join(baselines, "season").select(
        "season",
        "match_id",
        "over_id",
        "runs_needed",
        "chase_won",
        "baseline_probability",
        F.when(F.col("runs_needed") <= 0, 1.0).otherwise(share).alias("win_probability"),
    )
