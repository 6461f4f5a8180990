"""How far the values of every column moved from one season to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.melt import attribute_name, melt


def season_drift(df: DataFrame, season_column: str) -> DataFrame:
    """One row per season with an earlier one and per other column, compared with the nearest earlier season.

    ``drift`` is half the summed difference of the values' shares of the rows, NULL being a value: 0 for
    equal distributions, 1 for no common value. ``new_values`` and ``gone_values`` count values found on
    one side only; the missing shares are those of NULL. Rows without a season are left out.
    """
    names = [c for c in df.columns if c != season_column]
    df = df.where(F.col(season_column).isNotNull())
    # One row per season from here on, so a single ordered window over them is small.
    in_time = Window.orderBy("row_key")
    seasons = (
        df.groupBy(F.col(season_column).alias("row_key"))
        .agg(F.count(F.lit(1)).alias("season_rows"))
        .withColumns({"before": F.lag("row_key").over(in_time), "after": F.lead("row_key").over(in_time)})
    )
    counts = melt(df, names, season_column).groupBy("row_key", "pos", "value").agg(F.count(F.lit(1)).alias("n"))
    share, none = F.col("n") / F.col("season_rows"), F.lit(0.0)

    def seen_from(season: str, previous: str, now, past):
        return F.struct(
            F.col(season).alias("season"), F.col(previous).alias("previous_season"), now.alias("now"), past.alias("past")
        )

    both_sides = F.array(seen_from("row_key", "before", share, none), seen_from("after", "row_key", none, share))
    compared = (
        counts.join(seasons, "row_key")
        .select("pos", "value", F.inline(both_sides))
        .where("season IS NOT NULL AND previous_season IS NOT NULL")
        .groupBy("season", "previous_season", "pos", "value")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    )
    missing = lambda side: F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0.0))
    return (
        compared.groupBy("season", "previous_season", "pos")
        .agg(
            (F.sum(F.abs(F.col("now") - F.col("past"))) / 2).alias("drift"),
            F.count_if(F.expr("value IS NOT NULL AND past = 0")).alias("new_values"),
            F.count_if(F.expr("value IS NOT NULL AND now = 0")).alias("gone_values"),
            missing("now").alias("missing_share"),
            missing("past").alias("previous_missing_share"),
        )
        .select(
            "season", attribute_name(names).alias("attribute"), "previous_season", "drift",
            "new_values", "gone_values", "missing_share", "previous_missing_share",
        )
    )
