"""Strengths of batters and bowlers, each adjusted for the opponents they met.

A plain average favours batters who face weak bowling. Here the runs of a delivery are the overall mean
plus the strength of its striker plus that of its bowler, fitted by least squares with a penalty that
draws the strengths of players with few deliveries towards zero.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import work_dir

PENALTY = 100.0
TOLERANCE = 1e-6
_PLAYER = ["role", "player_id"]


def player_strengths(deliveries: DataFrame, penalty: float = PENALTY, most_steps: int = 500) -> DataFrame:
    """Per player and role: deliveries, plain mean of runs, and the mean against average opponents.

    The fit needs only the count of deliveries and the sum of runs of every striker and bowler who met.
    It is solved by conjugate gradients, where each step is one join and one sum over these meetings and
    is stored, so a lost executor costs one step at most. The steps end once no strength can be further
    from the exact one than ``TOLERANCE`` times the root mean square of the runs.

    Rows without striker, bowler or runs are left out; repeated rows count; no rows give an empty result.
    """
    spark, root = deliveries.sparkSession, work_dir(deliveries.sparkSession, "player-strengths")
    runs = F.col("runs_scored").cast("double")
    deliveries.where("striker IS NOT NULL AND bowler IS NOT NULL AND runs_scored IS NOT NULL").groupBy("striker", "bowler").agg(
        F.count(F.lit(1)).alias("n"), F.sum(runs).alias("runs"), F.sum(runs * runs).alias("squares")
    ).write.parquet(f"{root}/meetings")
    meetings = spark.read.parquet(f"{root}/meetings")
    rows, scored, squares = meetings.agg(F.sum("n"), F.sum("runs"), F.sum("squares")).first()
    mean, tolerance = (scored / rows, TOLERANCE * math.sqrt(squares / rows)) if rows else (0.0, 0.0)

    def side(role: str, player: str, opponent_role: str, opponent: str):
        return F.struct(
            F.lit(role).alias("role"),
            F.col(player).cast("long").alias("player_id"),
            F.lit(opponent_role).alias("opponent_role"),
            F.col(opponent).cast("long").alias("opponent_id"),
        )

    both = F.array(side("striker", "striker", "bowler", "bowler"), side("bowler", "bowler", "striker", "striker"))
    sides = meetings.select(F.inline(both), "n", "runs")
    # The residual starts as what each player's runs differ from the mean; the first direction follows it.
    state = (
        sides.groupBy(*_PLAYER)
        .agg(F.sum("n").alias("n"), F.sum("runs").alias("runs"))
        .withColumns({"strength": F.lit(0.0), "residual": F.col("runs") - mean * F.col("n"), "weight": F.col("n") + penalty})
        .withColumn("direction", F.col("residual") / F.col("weight"))
    )
    products = {
        "rr": "residual * residual", "rr_w": "residual * residual / weight", "rc_w": "residual * change / weight",
        "cc_w": "change * change / weight", "dc": "direction * change",
    }
    for step in range(most_steps):
        opponents = state.select(F.col("role").alias("opponent_role"), F.col("player_id").alias("opponent_id"), "direction")
        pulled = sides.join(opponents, ["opponent_role", "opponent_id"]).groupBy(*_PLAYER).agg(F.sum(F.col("n") * F.col("direction")).alias("pull"))
        changed = state.join(pulled, _PLAYER).withColumn("change", F.col("weight") * F.col("direction") + F.col("pull")).drop("pull")
        changed.write.parquet(f"{root}/step-{step}")
        state = spark.read.parquet(f"{root}/step-{step}")
        sums = state.agg(*[F.coalesce(F.sum(F.expr(e)), F.lit(0.0)).alias(name) for name, e in products.items()]).first()
        # The penalty bounds how far a residual of this length can be from the solution.
        if math.sqrt(sums["rr"]) <= penalty * tolerance:
            return state.select(
                "player_id",
                "role",
                F.col("n").alias("deliveries"),
                (F.col("runs") / F.col("n")).alias("plain_average"),
                (mean + F.col("strength")).alias("adjusted_average"),
            )
        length = sums["rr_w"] / sums["dc"]
        left = max(sums["rr_w"] - 2 * length * sums["rc_w"] + length * length * sums["cc_w"], 0.0)
        residual = F.col("residual") - length * F.col("change")
        state = state.select(
            *_PLAYER, "n", "runs", "weight",
            (F.col("strength") + length * F.col("direction")).alias("strength"),
            residual.alias("residual"),
            (residual / F.col("weight") + left / sums["rr_w"] * F.col("direction")).alias("direction"),
        )
    raise RuntimeError(f"player strengths did not settle within {most_steps} steps")
