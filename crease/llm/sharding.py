"""Uniform random shuffle of a corpus into shards of exact size.

How many rows go from each source partition to each piece of a shard is drawn first, from the
hypergeometric distribution that a uniform shuffle of all rows would give. Each partition then deals
its rows out in random order by those counts, rows are exchanged once, and every piece is put into a
random order again. Shard sizes differ by one row at most, and no shard has to fit one task.

The counts of a partition come from halving the list of partitions again and again, so every task
draws its own row of the matrix from the seed and the partition sizes. The rows are stored with their
source positions first: a task that runs again after a loss deals the same rows to the same places.

Defined results: NULL texts and repeated rows are rows like others; an empty table gives empty shards;
further columns are kept, but ``shard`` and ``slot`` are replaced, and names starting with ``_from_`` and
``_piece`` are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.session import work_dir

#: A shard is put in order in this many pieces at least, and in more if they would have more rows than this.
PIECES, PIECE_ROWS = 8, 250_000


def draw_hypergeometric(rng: np.random.Generator, good: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows come from ``good`` ones, drawn without replacement, at any size.

    The exact probabilities around the mean follow from each other; those beyond twelve standard
    deviations add up to less than the rounding of one draw.
    """
    total = good + others
    low, high = max(0, drawn - others), min(drawn, good)
    if low == high:
        return low
    mean = drawn * good / total
    reach = 20 + 12 * (mean * (others / total) * ((total - drawn) / max(total - 1, 1))) ** 0.5
    k = np.arange(max(low, int(mean - reach)), min(high, int(mean + reach) + 1) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(others - drawn + k[1:])
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    running = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(running, rng.random() * running[-1])])


def draw_split(rng: np.random.Generator, capacity: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` random rows fall to each place, given the places' capacities."""
    out, left = np.zeros(len(capacity), np.int64), int(capacity.sum())
    for k, room in enumerate(map(int, capacity)):
        if not rows:
            break
        out[k] = draw_hypergeometric(rng, room, left - room, rows)
        rows, left = rows - int(out[k]), left - room
    return out


def partition_row(part: int, ends: np.ndarray, capacity: np.ndarray, seed: int) -> np.ndarray:
    """Row ``part`` of the partition-to-piece matrix; ``ends`` are running totals of partition sizes."""
    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_split(np.random.default_rng([seed, low, high]), capacity, int(ends[middle] - ends[low]))
        low, high, capacity = (low, middle, left) if part < middle else (middle, high, capacity - left)
    return capacity


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``parts`` whole numbers, at most one apart, that add up to ``total``."""
    return total // parts + (np.arange(parts) < total % parts)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All columns of ``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard)."""
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "shards")
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows.withColumns({"_from_part": F.spark_partition_id(), "_from_row": position}).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = {r[0]: r[1] for r in stored.groupBy("_from_part").count().collect()}
    ends = np.concatenate([[0], np.cumsum([sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)])]).astype(np.int64)
    shard_sizes = even_sizes(int(ends[-1]), shards)
    pieces = max(PIECES, -(-int(shard_sizes.max()) // PIECE_ROWS))
    capacity = np.concatenate([even_sizes(int(n), pieces) for n in shard_sizes])

    @F.pandas_udf("int")
    def piece_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        current, dealt = -1, np.zeros(0, np.int64)
        for part, row in batches:
            out = np.zeros(len(part), np.int64)
            for p in part.unique():
                if p != current:
                    counts = partition_row(int(p), ends, capacity, seed)
                    current, dealt = p, np.random.default_rng([seed, int(p)]).permutation(np.repeat(np.arange(len(counts)), counts))
                here = (part == p).to_numpy()
                out[here] = dealt[row.to_numpy()[here]]
            yield pd.Series(out)

    order = [F.xxhash64(F.lit(seed), "_from_part", "_from_row"), "_from_part", "_from_row"]
    place = F.row_number().over(Window.partitionBy("_piece").orderBy(*order)) - 1
    starts = (np.cumsum(capacity.reshape(shards, pieces), axis=1) - capacity.reshape(shards, pieces)).ravel()
    first = F.lit([int(s) for s in starts])
    return (
        stored.withColumn("_piece", piece_of("_from_part", "_from_row"))
        .withColumn("slot", F.get(first, F.col("_piece")).cast("long") + place)
        .withColumn("shard", F.floor(F.col("_piece") / pieces).cast("int"))
        .drop("_from_part", "_from_row", "_piece")
    )


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Shuffle all documents into shards and describe each one from the row that arrived there."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    placed = shuffle_into_shards(docs, shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
