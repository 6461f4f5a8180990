"""Streams: the final tables equal their batch counterparts, also across a restart that replays a
batch, and ingestion drops repeats that arrive far apart."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crease import queries
from crease.reference_sql import sql_text
from crease.streaming import deliveries as streaming
from tests.oracle import assert_same_result

STREAMS = ["stream_ingest_deliveries", "stream_innings_totals", "stream_chase_state", "stream_top_scorers", "stream_null_counts"]


def _split_deliveries(spark, source_dir: str, parts: int) -> tuple[str, list[Path]]:
    """The deliveries of ``source_dir`` cut into ``parts`` files in a staging folder, with the
    repeats kept in different files."""
    staging = Path(tempfile.mkdtemp(prefix="crease-stream-src-"))
    raw = spark.read.parquet(f"{source_dir}/ball_by_ball.parquet")
    chunks = raw.withColumn("_part", F.pmod(F.hash(*raw.columns[:4], F.monotonically_increasing_id()), F.lit(parts)))
    files = []
    for i in range(parts):
        out = staging / f"part{i}"
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(out))
        src = next(out.glob("*.parquet"))
        files.append(src)
    return str(staging), files


def _arrive(files: list[Path], inbox: Path, names: range) -> None:
    for i in names:
        shutil.copy(files[i], inbox / f"ball_by_ball-{i:03d}.parquet")


def test_restart_replays_a_batch_without_double_counting(spark, odd_dir):
    _, files = _split_deliveries(spark, odd_dir, 4)
    inbox = Path(tempfile.mkdtemp(prefix="crease-inbox-"))
    work = Path(tempfile.mkdtemp(prefix="crease-stream-"))
    partials, checkpoint = str(work / "partials"), str(work / "checkpoint")

    _arrive(files, inbox, range(0, 2))
    stream = streaming.read_delivery_stream(spark, str(inbox), max_files_per_trigger=1)
    streaming.run_partial_aggregates(stream, streaming.innings_totals_batch, partials, checkpoint)
    # Forget that the last batch finished, as if the job stopped after writing it.
    commits = sorted((Path(checkpoint) / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    (commits[-1].parent / f".{commits[-1].name}.crc").unlink(missing_ok=True)

    _arrive(files, inbox, range(2, 4))
    stream = streaming.read_delivery_stream(spark, str(inbox), max_files_per_trigger=1)
    streaming.run_partial_aggregates(stream, streaming.innings_totals_batch, partials, checkpoint)
    result = streaming.innings_totals_current(spark, partials).select(
        "match_id", "innings_no", "total_runs", "wickets", "deliveries", "legal_balls"
    )
    assert_same_result(result, odd_dir, sql_text("innings_totals"))


def test_chases_fold_old_batches_and_count_late_rows_once(spark, odd_dir):
    _, files = _split_deliveries(spark, odd_dir, 6)
    inbox = Path(tempfile.mkdtemp(prefix="crease-inbox-"))
    work = Path(tempfile.mkdtemp(prefix="crease-stream-"))
    partials, checkpoint = str(work / "partials"), str(work / "checkpoint")

    def run() -> None:
        stream = streaming.read_delivery_stream(spark, str(inbox), max_files_per_trigger=1)
        streaming.run_chases(stream, partials, checkpoint, fold_every=2)

    _arrive(files, inbox, range(0, 5))
    run()
    # Forget that the last batch, which folds all before it, finished.
    commits = sorted((Path(checkpoint) / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    assert int(commits[-1].name) == 4
    commits[-1].unlink()
    commits[-1].with_name(".4.crc").unlink(missing_ok=True)
    _arrive(files, inbox, range(5, 6))
    run()
    assert_same_result(streaming.chases_current(spark, partials), odd_dir, sql_text("stream_chase_state"))
    # Batches that the fold covers are not read any more.
    for batch in range(4):
        shutil.rmtree(f"{partials}/batch={batch}")
    assert_same_result(streaming.chases_current(spark, partials), odd_dir, sql_text("stream_chase_state"))


def test_ingest_keeps_its_state_on_disk(spark, odd_dir, tmp_path):
    stream = streaming.read_delivery_stream(spark, odd_dir)
    streaming.ingest_deliveries(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    offsets = (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in offsets
    assert not spark.conf.get(streaming.STATE_STORE, None)


def test_ingest_keeps_rows_that_differ_only_in_date_text(spark):
    # Two deliveries that differ only in how the date is written; both must stay.
    inbox = Path(tempfile.mkdtemp(prefix="crease-inbox-"))
    work = Path(tempfile.mkdtemp(prefix="crease-ingest-"))
    from crease.sources.schemas import BALL_BY_BALL

    base = {c: None for c in BALL_BY_BALL.columns}
    base.update(match_id=1, over_id=1, ball_id=1, innings_no=1, season=2008)
    rows = [dict(base, match_date="4/8/2008"), dict(base, match_date="04/08/2008"), dict(base, match_date="4/8/2008")]
    spark.createDataFrame(rows, BALL_BY_BALL.schema).coalesce(1).write.parquet(str(work / "src"))
    shutil.copy(next((work / "src").glob("*.parquet")), inbox / "ball_by_ball-0.parquet")
    stream = streaming.read_delivery_stream(spark, str(inbox))
    streaming.ingest_deliveries(stream, str(work / "t"), str(work / "ck"))
    dates = sorted(r.match_date for r in streaming.read_ingested(spark, str(work / "t")).collect())
    assert dates == ["08-04-2008", "08-04-2008"]


def test_continuous_trigger_returns_a_running_query(spark, odd_dir):
    _, files = _split_deliveries(spark, odd_dir, 2)
    inbox = Path(tempfile.mkdtemp(prefix="crease-inbox-"))
    work = Path(tempfile.mkdtemp(prefix="crease-live-"))
    _arrive(files, inbox, range(0, 2))
    stream = streaming.read_delivery_stream(spark, str(inbox))
    query = streaming.run_partial_aggregates(
        stream, streaming.innings_totals_batch, str(work / "partials"), str(work / "ck"), {"processingTime": "1 second"}
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    result = streaming.innings_totals_current(spark, str(work / "partials"))
    assert_same_result(result, odd_dir, sql_text("innings_totals"))


def test_folder_of_part_files_reads_like_a_single_file(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/ball_by_ball.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "ball_by_ball.parquet"))
    query = (
        streaming.read_delivery_stream(spark, str(tmp_path))
        .writeStream.format("memory").queryName("part_files").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table("part_files").count() == raw.count() > 0


def test_ingest_keeps_digests_and_no_whole_rows_in_its_state(spark, sf_tiny):
    work = Path(tempfile.mkdtemp(prefix="crease-stream-state-"))
    rows = spark.read.parquet(f"{sf_tiny}/ball_by_ball.parquet").limit(50)
    # Long texts made up for the test, which do not compress well.
    long_text = F.concat(*[F.sha2(F.concat_ws("-", "match_id", "over_id", "ball_id", F.lit(k)), 512) for k in range(80)])
    rows.withColumn(rows.columns[7], long_text).write.parquet(str(work / "ball_by_ball.parquet"))
    stream = streaming.read_delivery_stream(spark, str(work))
    streaming.ingest_deliveries(stream, str(work / "table"), str(work / "checkpoint"))
    assert streaming.read_ingested(spark, str(work / "table")).count() == rows.distinct().count()
    kept = sum(f.stat().st_size for f in (work / "checkpoint" / "state").rglob("*") if f.is_file() and f.suffix != ".crc")
    texts = sum(len(r[0]) for r in spark.read.parquet(str(work / "ball_by_ball.parquet")).select(rows.columns[7]).collect())
    assert texts > 400_000 > kept
