"""Link documents whose word shingles have a high Jaccard similarity; no such link is lost.

Two sets that reach the threshold share a token among their first few under *any* order of all tokens.
Several global orders are used at once, all with rare tokens first: candidates meet on a shared prefix
token of the first order and must share one under every other order. Only the pairs that pass all of these
filters have their full token sets fetched and compared.
Rarity comes from a fixed-size table of counts over all documents.

Documents with equal sets are one representative from the start. Around each prefix token the other
documents are first compared with the most typical one, the hub. Only pairs that are then still in
different components, and that sizes and token places allow, are compared with each other, so a large
group of copies costs about one comparison per copy and token, not one per pair.

Defined results: documents without words have an empty set and link with nothing, not even each other;
a text shorter than a shingle is one shingle; repeated rows link; an empty table gives an empty result;
further columns are ignored. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import hashing
from crease.llm.components import components
from crease.llm.settings import small_batches
from crease.session import work_dir

ORDERS = 3
SLICE_BYTES = 1 << 18
_SLICES, _SLICE_BITS = 32, 16
_BUCKET_SHIFT = np.uint64(64 - 21)
_FILTER_BUCKETS = 1 << 22


def token_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Documents per hash bucket of their shingles, over all documents, in a table of 2 ** 21 counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_SLICES << _SLICE_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in hashing.text_slices(batch.column(0), SLICE_BYTES):
                found, _ = hashing.shingles(hashing.words(data, offsets), size)
                np.add.at(table, (found >> _BUCKET_SHIFT).astype(np.int64), 1)
        yield packed({k: part for k, part in enumerate(table.reshape(_SLICES, -1))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(pa.decompress(counts.as_buffer(), (1 << _SLICE_BITS) * 8, "zstd"), np.int64)
                sums[part] = sums.get(part, 0) + values
        yield packed(sums)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in parts.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(data, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(_SLICES, "part").mapInArrow(add, schema).collect()
    table = np.zeros((_SLICES, 1 << _SLICE_BITS), np.int64)
    for part, counts in rows:
        table[part] = np.frombuffer(pa.decompress(bytes(counts), table[0].nbytes, "zstd", asbytes=True), np.int64)
    return np.minimum(table.ravel(), (1 << 24) - 1).astype(np.uint32)


def _prefix(tokens: np.ndarray, counts: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under one of the global orders; a similar set shares one of them."""
    shuffled = hashing.mix(tokens ^ np.uint64(order * 0x5851F42D4C957F2D & (1 << 64) - 1)) >> np.uint64(24)
    key = (counts.astype(np.uint64) << np.uint64(40)) | shuffled
    return tokens[np.argsort(key, kind="stable")[: len(tokens) - -(-percent * len(tokens) // 100) + 1]]


def _similar(a: str, b: str, shared: str, percent: int) -> str:
    """SQL test whether ``shared`` tokens of sets of sizes ``a`` and ``b`` reach the similarity."""
    return f"({100 + percent}L * {shared} >= {percent}L * ({a} + {b}))"


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Documents link when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths; ``component_id`` is the smallest doc_id that links reach.
    """
    with small_batches(docs.sparkSession):
        return _link(docs, size, percent)


def _link(docs: DataFrame, size: int, percent: int) -> DataFrame:
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    table = spark.sparkContext.broadcast(token_counts(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                tokens, bounds = hashing.shingles(hashing.words(data, offsets), size)
                counts = table.value[(tokens >> _BUCKET_SHIFT).astype(np.int64)]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashing.mix(tokens + np.uint64(1)))])
                more = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashing.mix(tokens ^ np.uint64(0xA5A5A5A5)))])
                prefixes = [_prefix(tokens[a:b], counts[a:b], 0, percent) if b > a else tokens[:0] for a, b in zip(bounds[:-1], bounds[1:])]
                common = [float(np.log1p(table.value[(p >> _BUCKET_SHIFT).astype(np.int64)]).mean()) if len(p) else 0.0 for p in prefixes]
                limits = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row),
                        pa.array(np.diff(bounds)),
                        pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                        pa.array((more[bounds[1:]] - more[bounds[:-1]]).view(np.int64)),
                        pa.array(common),
                        pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64))),
                    ],
                    ["doc_id", "n", "set_a", "set_b", "common", "prefix"],
                )

    schema = "doc_id long, n long, set_a long, set_b long, common double, prefix array<long>"
    docs.mapInArrow(describe, schema).write.parquet(f"{path}/sets")
    described = spark.read.parquet(f"{path}/sets")
    same = ["n", "set_a", "set_b"]
    unique = described.where("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"),
        F.first(F.round(100 * F.col("common")).cast("int")).alias("common"),
        F.first("prefix").alias("prefix"),
        F.count(F.lit(1)).alias("copies"),
    )
    index = unique.select("id", F.col("n").cast("int"), "common", F.posexplode("prefix").alias("at", "token"))
    # Most prefix tokens occur in one document only; they go before anything else is known of them.
    shared = index.select("token").groupBy("token").count().where("count > 1").select("token")
    index.join(shared, "token").write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    hubs = index.groupBy("token").agg(F.max(F.struct("common", "id", "n", "at")).alias("hub"))
    compare = _comparer(docs, table, size, percent, path)

    possible = lambda a, b, at, bt: _similar(a, b, f"least({a} - {at}, {b} - {bt})", percent)
    spokes = index.join(hubs, "token").where("id != hub.id").where(possible("n", "hub.n", "at", "hub.at"))
    first = compare(spokes.select(F.least("id", "hub.id").alias("u"), F.greatest("id", "hub.id").alias("v")).distinct(), "first")
    groups = components(first)

    named = index.join(groups, "id", "left").select("token", "id", "n", "at", F.coalesce("component", "id").alias("component"))
    mixed = named.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_groups = named.join(mixed.select("token"), "token")
    left, right = open_groups.alias("x"), open_groups.alias("y")
    apart = F.expr("x.token = y.token AND x.id < y.id AND x.component != y.component AND " + possible("x.n", "y.n", "x.at", "y.at"))
    pairs = left.join(right, apart).select(F.col("x.id").alias("u"), F.col("y.id").alias("v")).distinct()
    second = compare(pairs.join(spark.read.parquet(f"{path}/first-pairs"), ["u", "v"], "left_anti"), "second")
    groups = components(first.union(second))

    # Stored, so that the last join is dealt anew and a large group of copies can be split there.
    members = unique.select(*same, "id", "copies").join(groups, "id", "left").where("copies > 1 OR component IS NOT NULL")
    members.select(*same, F.coalesce("component", "id").alias("component")).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    return described.select("doc_id", *same).join(members, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def _comparer(docs: DataFrame, table, size: int, percent: int, path: str):
    """A function that keeps the linked ones of document pairs ``(u, v)`` and stores them.

    Prefixes and token sets are computed again for the documents of the pairs only. Those are told by a
    table of 2 ** 22 marks at most; a document marked by chance only has its tokens stored in vain.
    """
    spark = docs.sparkSession
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(_FILTER_BUCKETS)).cast("int")
    firsts = [f"first_{k}" for k in range(1, ORDERS)]

    def tokens_in(pairs: DataFrame, name: str, full: bool) -> DataFrame:
        """The token sets of the documents of ``pairs``, or their prefixes under the other orders."""
        marks = np.zeros(_FILTER_BUCKETS, bool)
        met = pairs.select(F.explode(F.array(bucket("u"), bucket("v"))).alias("b")).distinct()
        marks[met.toPandas()["b"].to_numpy(np.int64)] = True
        marked = spark.sparkContext.broadcast(np.packbits(marks))
        rows = docs.select(F.col("doc_id").alias("id"), "text", bucket("doc_id").alias("b"))
        schema = "id long, " + ("tokens array<long>" if full else ", ".join(f"{f} array<int>" for f in firsts))
        rows.mapInArrow(lambda batches: tokens_of(batches, marked, full), schema).write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def tokens_of(batches: Iterator[pa.RecordBatch], marked, full: bool) -> Iterator[pa.RecordBatch]:
        met = np.unpackbits(marked.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(met[batch.column(2).to_numpy(zero_copy_only=False)]))
            for row, end, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                tokens, bounds = hashing.shingles(hashing.words(data, offsets), size)
                ids, lists = batch.column(0).slice(row, end - row), []
                if full:
                    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens.view(np.int64)))]
                    yield pa.RecordBatch.from_arrays([ids, *lists], ["id", "tokens"])
                    continue
                counts = table.value[(tokens >> _BUCKET_SHIFT).astype(np.int64)]
                for order in range(1, ORDERS):
                    parts = [_prefix(tokens[a:b], counts[a:b], order, percent) if b > a else tokens[:0] for a, b in zip(bounds[:-1], bounds[1:])]
                    limits = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in parts])]), pa.int32())
                    lists.append(pa.ListArray.from_arrays(limits, pa.array(np.concatenate(parts).astype(np.uint32).view(np.int32))))
                yield pa.RecordBatch.from_arrays([ids, *lists], ["id", *firsts])

    def passing(pairs: DataFrame, sets: DataFrame, test: str, name: str) -> DataFrame:
        columns = [c for c in sets.columns if c != "id"]
        joined = pairs.join(sets.select(F.col("id").alias("u"), F.struct(*columns).alias("a")), "u")
        joined = joined.join(sets.select(F.col("id").alias("v"), F.struct(*columns).alias("b")), "v")
        joined.where(test).select("u", "v").write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        pairs.write.parquet(f"{path}/{name}-pairs")
        pairs = spark.read.parquet(f"{path}/{name}-pairs")
        every_order = " AND ".join(f"arrays_overlap(a.{f}, b.{f})" for f in firsts)
        pairs = passing(pairs, tokens_in(pairs, f"{name}-prefixes", False), every_order, f"{name}-candidates")
        enough = _similar("size(a.tokens)", "size(b.tokens)", "size(array_intersect(a.tokens, b.tokens))", percent)
        return passing(pairs, tokens_in(pairs, f"{name}-tokens", True), enough, name)

    return compare


def link_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), size=3, percent=90)
