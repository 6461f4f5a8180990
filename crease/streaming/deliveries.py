"""Deliveries as a stream: ingestion without repeats, and tables kept current as rows arrive.

Source. Delivery files land in a folder; the stream picks up every file whose name starts with
``ball_by_ball`` and ends in ``.parquet``, binding columns to the fixed schema by position.

Ingestion drops exact repeats however far apart they arrive, with Spark's streaming
de-duplication over a 128-bit digest of the raw columns (its state holds one per distinct row), and appends to
the deliveries table partitioned by season through the file sink, whose log makes every batch land
exactly once across restarts.

Running tables (innings totals, chases, runs per batter and season, null-like counts) keep no growing
state: each micro-batch reduces its own rows to a partial aggregate and writes it to a folder named
after the batch id, replacing whatever an interrupted attempt of that batch left. The current table
is the sum of the partial aggregates, so a restart from the checkpoint replays a batch without
counting it twice, and the work per batch is proportional to the batch, not to the history.

Chases also fold: every so many batches, the partial aggregates so far are summed into one, and reading
starts from there. A match that has gone idle takes no memory and no work but its row in the sum, and
rows that arrive late still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions import is_null_like, month_first_to_day_first, row_digest
from crease.operators import match_stats, reports
from crease.operators.melt import column
from crease.sources.raw import bind_by_position
from crease.sources.schemas import BALL_BY_BALL

FILE_PATTERN = "ball_by_ball*.parquet"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery files in ``source_dir`` as a stream, bound to the fixed schema by position."""
    # The pattern is part of the path, so it fits single files and folders of part files alike.
    path = f"{source_dir.rstrip('/')}/{FILE_PATTERN}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_by_position(reader.parquet(path), BALL_BY_BALL)


def _run(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery | None:
    """Start ``writer``. Without ``trigger`` it consumes the input available now and returns when
    done; with one (for example ``{"processingTime": "1 minute"}``) it keeps running and the
    query is returned to the caller."""
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start(path) if path else writer.start()
    if trigger is None:
        query.awaitTermination()
        return None
    return query


def ingest_deliveries(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery | None:
    """Append each distinct whole delivery row once to the deliveries table at ``table_path``,
    partitioned by season, with ``match_date`` rewritten as ``dd-MM-yyyy`` text.

    Repeats are recognised on the raw columns, before the date is rewritten, so two rows that
    differ only in how their date is written both stay. Rerunning with the same ``checkpoint``
    continues where the last run stopped.

    The state holds the digest of each distinct row, 16 bytes however wide the row is. It is kept on disk
    by RocksDB, not in executor memory, unless the session names a state store of its own.
    """
    digest = row_digest([column(stream, c) for c in stream.columns])
    halves = {f"_digest{k}": digest[f"h{k}"] for k in (1, 2)}
    distinct = stream.withColumns(halves).dropDuplicates(list(halves)).drop(*halves)
    cleaned = distinct.withColumn("match_date", month_first_to_day_first("match_date"))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(BALL_BY_BALL.season_column)
        .outputMode("append")
    )
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE, None):
        return _run(writer, trigger, table_path)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return _run(writer, trigger, table_path)
    finally:
        conf.unset(STATE_STORE)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested deliveries, columns in the fixed order (read through the sink's log)."""
    return spark.read.parquet(table_path).select(*BALL_BY_BALL.columns)


def run_partial_aggregates(
    stream: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
    partials_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Reduce every micro-batch with ``reduce_batch`` and store the result under
    ``partials_path/batch=<id>``, replacing an earlier attempt of the same batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{partials_path}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def _partials(spark: SparkSession, partials_path: str) -> DataFrame:
    return spark.read.parquet(partials_path).drop("batch")


# --- innings totals ---------------------------------------------------------------------------

INNINGS_MEASURES = ["total_runs", "wickets", "deliveries", "legal_balls"]


def innings_totals_batch(batch: DataFrame) -> DataFrame:
    return match_stats.innings_totals(batch)


def innings_totals_current(spark: SparkSession, partials_path: str) -> DataFrame:
    """Innings totals over every batch stored so far."""
    return (
        _partials(spark, partials_path)
        .groupBy("match_id", "innings_no")
        .agg(*[F.sum(m).cast("long").alias(m) for m in INNINGS_MEASURES])
    )


# --- chases -----------------------------------------------------------------------------------

FOLD_EVERY = 100
CHASE_MEASURES = ["set_runs", "made_runs", "balls", "wickets", "chase_rows"]
_CHASE_PARTIALS = "match_id long, " + ", ".join(f"{m} long" for m in CHASE_MEASURES)


def chase_batch(batch: DataFrame) -> DataFrame:
    """Per batch and match: runs of the first innings; runs, balls, wickets and rows of the second."""
    runs = F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))
    chasing = F.col("innings_no") == 2
    legal = ~F.coalesce(F.col("extra_type").isin("wides", "noballs"), F.lit(False))
    return batch.where(F.col("innings_no").isin(1, 2)).groupBy("match_id").agg(
        F.sum(F.when(chasing, 0).otherwise(runs)).alias("set_runs"),
        F.sum(F.when(chasing, runs).otherwise(0)).alias("made_runs"),
        F.count_if(chasing & legal).alias("balls"),
        F.count_if(chasing & F.col("player_out").isNotNull()).alias("wickets"),
        F.count_if(chasing).alias("chase_rows"),
    )


def _chase_sums(spark: SparkSession, partials_path: str, before: int | None = None) -> DataFrame:
    """The partial aggregates of all batches, or of those ``before`` one, summed from the last fold on."""
    every = spark.read.schema(f"{_CHASE_PARTIALS}, folded boolean, batch long").parquet(partials_path)
    every = every if before is None else every.where(F.col("batch") < before)
    last_fold = every.where("folded").agg(F.max("batch")).first()[0]
    recent = every if last_fold is None else every.where(F.col("batch") >= last_fold)
    return recent.groupBy("match_id").agg(*[F.sum(m).alias(m) for m in CHASE_MEASURES])


def run_chases(
    stream: DataFrame, partials_path: str, checkpoint: str, trigger: dict | None = None, fold_every: int = FOLD_EVERY
) -> StreamingQuery | None:
    """Keep the partial aggregates of all chases under ``partials_path``, one folder per batch.

    Every ``fold_every``-th batch stores the sums of all batches up to itself. A batch that is replayed
    after a stop reads only batches before it, so it stores the same again. Folders that a later fold
    covers are not read any more and may be removed by the owner of the storage.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums, folds = chase_batch(batch), batch_id > 0 and batch_id % fold_every == 0
        if folds:
            earlier = _chase_sums(batch.sparkSession, partials_path, before=batch_id)
            sums = sums.unionByName(earlier).groupBy("match_id").agg(*[F.sum(m).alias(m) for m in CHASE_MEASURES])
        stored = sums.withColumn("folded", F.lit(folds))
        stored.write.mode("overwrite").parquet(f"{partials_path}/batch={batch_id}")

    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger)


def chases_current(spark: SparkSession, partials_path: str) -> DataFrame:
    """Per match whose second innings has begun: the target, and the runs, balls and wickets left.

    An innings has 120 balls, wides and no-balls not counted, and ten wickets. What is left never falls
    below 0. Without a row of the first innings the target is 1.
    """
    target = F.col("set_runs") + 1

    def left(amount: Column) -> Column:
        return F.greatest(amount, F.lit(0)).cast("long")

    return _chase_sums(spark, partials_path).where("chase_rows > 0").select(
        "match_id",
        target.alias("target"),
        left(target - F.col("made_runs")).alias("runs_needed"),
        left(120 - F.col("balls")).alias("balls_left"),
        left(10 - F.col("wickets")).alias("wickets_left"),
    )


# --- runs per batter and season ---------------------------------------------------------------


def top_scorers_batch(matches: DataFrame, roster: DataFrame, players: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per batch: runs per (player_name, season_year), joining the batch to the static match,
    roster and player tables with the same semantics as the season report."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return reports.runs_by_batter(batch, matches, roster, players)

    return reduce_batch


def top_scorers_current(spark: SparkSession, partials_path: str) -> DataFrame:
    """Runs per batter name and season over every batch stored so far; NULL when all NULL."""
    return (
        _partials(spark, partials_path)
        .groupBy("player_name", "season_year")
        .agg(F.sum("total_runs").alias("total_runs"))
    )


# --- null-like counts -------------------------------------------------------------------------


def null_counts_batch(batch: DataFrame) -> DataFrame:
    """Per batch: one row of null-like counts per column."""
    return batch.agg(*[F.count_if(is_null_like(column(batch, c))).alias(f"{c}_count") for c in batch.columns])


def null_counts_current(spark: SparkSession, partials_path: str) -> DataFrame:
    """Null-like counts per delivery column over every batch stored so far."""
    names = [f"{c}_count" for c in BALL_BY_BALL.columns]
    partials = _partials(spark, partials_path)
    return partials.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
