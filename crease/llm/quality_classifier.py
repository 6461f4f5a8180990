"""Document quality by a regularised quadratic discriminant over transformed text statistics.

Each document is described by a few statistics of its characters, words and lines, transformed
towards symmetric distributions. Each class gets a mean and a covariance shrunk towards its diagonal;
a document's score is the logistic of its scaled log-density difference between the classes, taken
from Mahalanobis distances under Cholesky factors that are computed once.

Fitting uses at most ``max_rows`` labelled documents, chosen by a hash of their id; scoring covers every
document and its whole text. Defined results: a NULL text counts as empty; an empty text has all
statistics 0 and gets a score like any other; rows whose label is NULL are not learnt from; repeated
rows get equal scores; if a class has no labelled document, every text gets one score, by the share of the
labels; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import hashing

THRESHOLD = 0.3
MAX_LABELLED_ROWS = 20_000
SLICE_BYTES = 1 << 18
FEATURES = (
    "words", "word_length", "letters", "digits", "symbols", "punctuation", "capitals", "non_ascii",
    "repeated_neighbours", "distinct_words", "lone_marks", "repeated_lines", "words_per_line", "longest_word",
)
_KIND = np.full(256, 3, np.uint8)
for _k, _spans in enumerate([[(65, 91), (97, 123), (128, 256)], [(48, 58)], [(35, 39), (42, 43), (60, 61), (62, 63), (124, 125)]]):
    for _a, _b in _spans:
        _KIND[_a:_b] = _k


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; every share is smoothed before its logarithm."""
    found = hashing.words(data, offsets, lower=False)
    n_words, n = found.counts().astype(float), len(offsets) - 1
    owner = np.repeat(np.arange(n), found.counts())
    n_bytes = np.diff(offsets).astype(float)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole + 20))

    kind, lengths = _KIND[data], found.ends - found.starts
    filled = per_text(~hashing._IS_SPACE[data])
    hashes = found.hashes()
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    lone = np.zeros(len(hashes), bool)
    lone[:] = (lengths == 1) & (kind[found.starts] >= 2) if len(lengths) else False
    distinct, repeated_lines, n_lines = np.zeros(n), np.zeros(n), np.zeros(n)
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([offsets, breaks, breaks + 1])).astype(np.int64)
    line_hash = hashing.span_hashes(data, edges[:-1], edges[1:]) if len(edges) > 1 else np.zeros(0, np.uint64)
    long_line = np.diff(edges) > 1
    line_hash, line_at = line_hash[long_line], edges[:-1][long_line]
    line_bounds = np.searchsorted(line_at, offsets)
    for i in range(n):
        words = np.sort(hashes[found.bounds[i] : found.bounds[i + 1]])
        distinct[i] = np.count_nonzero(words[1:] != words[:-1]) + (len(words) > 0)
        lines = np.sort(line_hash[line_bounds[i] : line_bounds[i + 1]])
        n_lines[i] = len(lines)
        repeated_lines[i] = np.count_nonzero(lines[1:] == lines[:-1])
    longest = np.zeros(n)
    np.maximum.at(longest, owner, lengths)
    count = lambda flags: np.bincount(owner[flags], minlength=n).astype(float)
    columns = [
        np.log1p(n_words),
        np.log((filled + 5) / (n_words + 1)),
        *(share(per_text(kind == k) if k < 3 else filled - per_text(kind < 3), n_bytes) for k in range(4)),
        share(per_text((data >= 65) & (data < 91)), n_bytes),
        share(per_text(data >= 128), n_bytes),
        share(count(same), n_words),
        np.log((distinct + 10) / (n_words + 10)) + 0.12 * np.log1p(n_words),
        share(count(lone), n_words),
        np.log((repeated_lines + 0.5) / (n_lines + 5)),
        np.log((n_words + 5) / (n_lines + 1)),
        np.log1p(longest),
    ]
    return np.where((n_bytes > 0)[:, None], np.column_stack(columns), 0.0)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class densities over standardised statistics, with cached Cholesky factors."""

    center: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = 0.2, ridge: float = 0.05) -> QuadraticDiscriminant:
        """``shrinkage`` draws each class covariance to its diagonal and the pooled variance."""
        if len(np.unique(y)) != 2:
            none, odds = np.zeros(x.shape[1]), np.log((np.sum(y == 1) + 0.5) / (np.sum(y == 0) + 0.5))
            return cls(none, none + 1, (none, none), (np.diag(none + 1),) * 2, 0.0, float(odds))
        center, scale = x.mean(0), x.std(0) + 1e-6
        z = (x - center) / scale
        means, factors = [], []
        for label in (0, 1):
            part = z[y == label]
            spread = np.cov(part, rowvar=False, bias=True) if len(part) > 1 else np.eye(z.shape[1])
            spread = (1 - shrinkage) * spread + shrinkage * np.diag((np.diag(spread) + 1) / 2) + ridge * np.eye(z.shape[1])
            means.append(part.mean(0))
            factors.append(np.linalg.inv(np.linalg.cholesky(spread)))
        model = cls(center, scale, tuple(means), tuple(factors))
        return model._calibrated(model.difference(x), y)

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0."""
        z = (x - self.center) / self.scale
        logs = [
            np.log(np.diag(f)).sum() - 0.5 * (((z - m) @ f.T) ** 2).sum(1) for m, f in zip(self.means, self.factors)
        ]
        return logs[1] - logs[0]

    def _calibrated(self, d: np.ndarray, y: np.ndarray) -> QuadraticDiscriminant:
        """Fit the logistic curve from log-density differences to the share of class 1."""
        signed = np.sign(d) * np.log1p(np.abs(d))
        design, w = np.column_stack([signed, np.ones(len(d))]), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            gradient = design.T @ (y - p) - 1e-2 * w
            w = w + np.linalg.solve((design.T * (p * (1 - p) + 1e-6)) @ design + 1e-2 * np.eye(2), gradient)
        return QuadraticDiscriminant(self.center, self.scale, self.means, self.factors, max(float(w[0]), 1e-3), float(w[1]))

    def score(self, x: np.ndarray) -> np.ndarray:
        d = self.difference(x)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.sign(d) * np.log1p(np.abs(d)) + self.intercept, -35, 35)))


def fold(key: str | Column, folds: int) -> Column:
    """A stable fold number of a document id, from the CRC-32 of its text form."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % folds


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> QuadraticDiscriminant:
    """Fit on at most ``max_rows`` labelled documents of ``labels(doc_id, quality)``."""
    chosen = (
        labels.where(F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _statistics_of(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])

    found = rows.select("label", "text").mapInArrow(describe, "label int, x array<double>").toPandas()
    return QuadraticDiscriminant.fit(np.stack(found["x"]) if len(found) else np.zeros((0, len(FEATURES))), found["label"].to_numpy())


def _statistics_of(texts: pa.Array) -> np.ndarray:
    parts = [statistics(data, offsets) for _, _, data, offsets in hashing.text_slices(texts, SLICE_BYTES)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


def quality(model: QuadraticDiscriminant, text: Column | str = "text") -> Column:
    """The score of a text, 0 to 1; higher means better."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_statistics_of(texts)))

    return scored(text)


def score_quality(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document, having learnt from labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality(train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
