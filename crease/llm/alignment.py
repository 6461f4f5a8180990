"""Align the tokens that two tokenizers make of the same texts, and count which tokens meet.

A byte-level BPE vocabulary (A) and a sentencepiece model (B) each cut a text, led by one space, into
tokens. Tokens of the two overlap where they share bytes. Every token points to the farthest-right token
that it overlaps, and the last A token of a connected group to itself; following two pointers at once, again
and again, brings all tokens to the last one of their group, which labels it.

How often two ids meet is counted over the whole corpus. Pairs above ``CARRIED_SHARE`` of all links, at most
its inverse, travel with the tasks; the links of rarer pairs are joined to their counts by exchange.

Defined results: a NULL or empty text, or one that either tokenizer changes, has no tokens: all its figures
are 0 and its digest is empty; repeated rows and ids are rows of their own; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.bpe import BytePairEncoder, load_encoder, ragged_take, slices
from crease.llm.settings import tokenizer_path
from crease.session import work_dir

CARRIED_SHARE = 2e-6
SLICE_CHARS = 200_000
_SEPARATORS = (",", "|", ";", "")
_COMMA, _BAR, _SEMICOLON, _NONE = range(4)


class Pieces(NamedTuple):
    """Byte strings by id, joined, and their bounds."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Pieces:
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in strings])]))


@functools.lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Pieces]:
    """A sentencepiece model and the bytes that each of its pieces stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, Pieces.of([bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])


@functools.cache
def written_ids(n: int) -> Pieces:
    """Every id below ``n`` as decimal text with each separator after it."""
    return Pieces.of([f"{i}{s}".encode() for i in range(n) for s in _SEPARATORS])


class Alignment(NamedTuple):
    """Figures of each text, the digests of its groups, and its links as codes of id pairs."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    codes: np.ndarray
    bounds: np.ndarray


def group_ends(last_b: np.ndarray, last_a: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each A and each B token the last A token of its group, by pointer doubling.

    ``last_b`` and ``last_a`` are the last tokens of the other side that a token overlaps; ``shared`` tells
    which A tokens end where a B token ends.
    """
    n = len(last_b)
    farthest = np.concatenate([np.where(shared, np.arange(n), n + last_b), last_a])
    while True:
        beyond = farthest[farthest]
        if np.array_equal(beyond, farthest):
            return farthest[:n], farthest[n:]
        farthest = beyond


def align(texts: list[str | None], encoder: BytePairEncoder, model: sentencepiece.SentencePieceProcessor, pieces: Pieces) -> Alignment:
    """Tokenize texts both ways and link the tokens."""
    led = [f" {t}" if t else "" for t in texts]
    ids_a, of_a = encoder.encode_batch(led, special=False)
    lists = model.encode([t or "" for t in texts], num_threads=1)
    of_b = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    ids_b = np.fromiter(chain.from_iterable(lists), np.int64, of_b[-1])
    data_a, at_a = encoder.token_bytes(ids_a)
    data_b, at_b = ragged_take(pieces.data, pieces.offsets, ids_b)
    bytes_a, bytes_b, sides = data_a.tobytes(), data_b.tobytes(), zip(at_a[of_a], at_a[of_a[1:]], at_b[of_b], at_b[of_b[1:]])
    whole = np.array([bytes_a[a:b] == t.encode() == bytes_b[c:d] for t, (a, b, c, d) in zip(led, sides)], bool)

    # Both sides now cover the same bytes, so ends can be compared across all texts at once.
    n_a, n_b = np.diff(of_a) * whole, np.diff(of_b) * whole
    keep_a, keep_b = np.repeat(whole, np.diff(of_a)), np.repeat(whole, np.diff(of_b))
    ids_a, ids_b = ids_a[keep_a].astype(np.int64), ids_b[keep_b]
    ends_a, ends_b = np.cumsum(np.diff(at_a)[keep_a]), np.cumsum(np.diff(at_b)[keep_b])
    total = int(ends_a[-1]) if len(ends_a) else 0
    end = np.zeros((2, total + 1), bool)
    end[0, ends_a], end[1, ends_b] = True, True
    cuts = np.flatnonzero(end[0] | end[1])
    cut_a, cut_b = end[0, cuts], end[1, cuts]
    link_a, link_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    last_a, last_b = group_ends(link_b[cut_a], link_a[cut_b], cut_b[cut_a])

    limits_a, limits_b = np.concatenate([[0], np.cumsum(n_a)]), np.concatenate([[0], np.cumsum(n_b)])
    ends_group = last_a == np.arange(len(last_a))
    sizes_b = np.bincount(last_b, minlength=len(last_a))
    place_a = np.arange(len(last_a)) + (np.cumsum(sizes_b) - sizes_b)[last_a]
    place_b = np.arange(len(last_b)) + last_b + 1
    order = np.zeros(len(ids_a) + len(ids_b), np.int64)
    order[place_a] = ids_a * 4 + np.where(ends_group, _BAR, _COMMA)
    after_b = np.where(np.append(last_b[1:], -1) != last_b, _SEMICOLON, _COMMA)
    after_b[limits_b[1:][n_b > 0] - 1] = _NONE
    order[place_b] = ids_b * 4 + after_b
    table = written_ids(max(encoder.size, len(pieces.offsets) - 1))
    text, at = ragged_take(table.data, table.offsets, order)
    text, at = text.tobytes(), at[limits_a + limits_b]
    digests = [hashlib.sha256(text[a:b]).hexdigest() if b > a else "" for a, b in zip(at[:-1], at[1:])]

    groups, starts = np.concatenate([[0], np.cumsum(ends_group)]), np.concatenate([[0], np.cumsum(cut_a)])
    bounds = np.searchsorted(starts[1:], limits_a[1:], "left") + 1
    bounds = np.concatenate([[0], np.where(limits_a[1:] > 0, bounds, 0)])
    codes = ids_a[link_a] * (len(pieces.offsets) - 1) + ids_b[link_b]
    return Alignment(n_a, n_b, np.diff(groups[limits_a]), np.diff(bounds), digests, codes, bounds)


def store_links(docs: DataFrame, byte_file: str, piece_file: str, path: str) -> DataFrame:
    """Every document's figures with its distinct id pairs and how often each meets, stored in ``path``."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (model, pieces) = load_encoder(byte_file), load_pieces(piece_file)
        for batch in batches:
            row = 0
            for part in slices(batch.column(2).to_pylist(), SLICE_CHARS):
                found = align(part, encoder, model, pieces)
                owner = np.repeat(np.arange(len(part)), found.n_links)
                order = np.lexsort((found.codes, owner))
                codes, owner = found.codes[order], owner[order]
                first = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])) if len(codes) else order
                times = np.diff(np.append(first, len(codes))).astype(np.int32)
                limits = pa.array(np.searchsorted(owner[first], np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(limits, pa.array(values)) for values in (codes[first], times)]
                figures = [pa.array(np.asarray(n, np.int64)) for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]
                keys = [batch.column(k).slice(row, len(part)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *figures, pa.array(found.digests, pa.string()), *lists], names)
                row += len(part)

    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "codes", "times"]
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, codes array<long>, times array<int>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    rows.mapInArrow(linked, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(links: DataFrame, n_pieces: int, path: str) -> DataFrame:
    """``code, n, best``: how often each id pair meets, and whether no id meets its B token more often."""
    met = links.select(F.inline(F.arrays_zip("codes", "times"))).groupBy("codes").agg(F.sum("times").alias("n"))
    met.select(F.col("codes").alias("code"), "n").write.parquet(path)
    counts = links.sparkSession.read.parquet(path).withColumn("b", F.col("code") % n_pieces)
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b").select("code", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: numbers of tokens, groups and links, a digest of the groups,
    ``n_best``, the links to the id that the B token meets most often, and ``count_sum``, how often the ids of
    its links meet in all documents."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "alignment")
    links = store_links(docs, byte_file, piece_file, f"{path}/links")
    counts = pair_counts(links, len(load_pieces(piece_file)[1].offsets) - 1, f"{path}/pairs")
    least = CARRIED_SHARE * (links.agg(F.sum("n_links")).first()[0] or 0)
    frequent = counts.where(F.col("n") >= least).toPandas()
    order = np.argsort(frequent["code"].to_numpy(np.int64))
    carried = spark.sparkContext.broadcast([frequent[c].to_numpy(np.int64)[order] for c in ("code", "n", "best")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = carried.value
        for batch in batches:
            rows, codes = batch.column(0).to_numpy(), np.asarray(batch.column(1).flatten())
            times, sizes = np.asarray(batch.column(2).flatten(), np.int64), np.asarray(pa.compute.list_value_length(batch.column(1)))
            owner = np.repeat(np.arange(len(rows)), sizes)
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            hit = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            sums = [np.zeros(len(rows), np.int64) for _ in range(2)]
            for total, of_pair in zip(sums, (best, n)):
                np.add.at(total, owner[hit], times[hit] * of_pair[at[hit]])
            # One row per document with all that is known here, and one per rare pair to look up.
            rare, none = owner[~hit], np.zeros(np.count_nonzero(~hit), np.int64)
            columns = [np.concatenate(c) for c in ((rows, rows[rare]), (-1 - rows, codes[~hit]), (none[:0], np.zeros(len(rows), np.int64), times[~hit]))]
            columns += [np.concatenate([total, none]) for total in sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "code", "times", "n_best", "count_sum"])

    partial = links.select("row", "codes", "times").mapInArrow(summed, "row long, code long, times long, n_best long, count_sum long")
    joined = partial.join(counts.where(F.col("n") < least), "code", "left")
    of_pair = lambda value: F.col("times") * F.coalesce(F.col(value).cast("long"), F.lit(0))
    sums = joined.groupBy("row").agg(F.sum(F.col("n_best") + of_pair("best")).alias("n_best"), F.sum(F.col("count_sum") + of_pair("n")).alias("count_sum"))
    return links.drop("codes", "times").join(sums, "row").drop("row")


def align_corpus(spark: SparkSession, source_dir: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Align every document's tokens under both vocabularies."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return align_documents(docs, tokenizer_path(byte_file), tokenizer_path(piece_file, "piece_bpe_32k.model"))
