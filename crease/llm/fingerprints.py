"""Document fingerprints that tell how much of one text another holds, however unequal their lengths.

All runs of ``SHINGLE`` bytes of a text are hashed, and every hash below a fixed fraction of the range is
retained. So a fingerprint grows with its text, the fingerprint of several texts together is the union of
theirs, and the share of retained hashes that another fingerprint has too estimates containment.

A-Z count as lower case. Fingerprints are text: the sorted 32-bit hashes in base64.

Defined results: a text shorter than a shingle is one shingle; a text of which no hash is below the
fraction retains its smallest one; a NULL or empty text has the empty fingerprint, which is contained in
itself only; equal texts have equal fingerprints; an empty table gives an empty result.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm import hashing

SHINGLE = 20
#: One in so many hashes is retained: on average a hash per 16 bytes of text.
ONE_IN = 16
#: Texts hashed at once; the hashes of a slice take some hundred times its bytes.
SLICE_BYTES = 1 << 16


def retained(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE, one_in: int = ONE_IN) -> list[np.ndarray]:
    """The sorted retained hashes of each text of a byte array."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(offsets[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    ends = np.minimum(starts + shingle, np.repeat(offsets[1:], counts))
    hashes = hashing.span_hashes(hashing._LOWER[data], starts, ends)
    low = np.flatnonzero(hashes < np.uint64((1 << 64) // one_in))
    limits = np.searchsorted(low, bounds)
    found = []
    for row, (a, b) in enumerate(zip(limits[:-1], limits[1:])):
        own = hashes[low[a:b]] if b > a else hashes[bounds[row] : bounds[row + 1]]
        found.append(np.unique((own if b > a else own[own == own.min(initial=np.uint64(2**64 - 1))]) >> np.uint64(32)).astype("<u4"))
    return found


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def merge(first: str, second: str) -> str:
    """The fingerprint of two texts together."""
    return encode(np.union1d(decode(first), decode(second)))


def containment(inner: str, outer: str) -> float:
    """The estimated share of the first text's shingles that the second text has too."""
    return _share(decode(inner), decode(outer))


def _share(own: np.ndarray, others: np.ndarray) -> float:
    if np.array_equal(own, others):
        return 1.0
    return len(np.intersect1d(own, others, assume_unique=True)) / max(len(own), 1)


def _retained_in(texts: pa.Array) -> list[np.ndarray]:
    return [h for _, _, data, offsets in hashing.text_slices(texts, SLICE_BYTES) for h in retained(data, offsets)]


def _encoded(found: list[np.ndarray]) -> pa.Array:
    return pa.array([encode(h) for h in found], pa.string())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text."""

    @F.arrow_udf("string")
    def taken(texts: pa.Array) -> pa.Array:
        return _encoded(_retained_in(texts))

    return taken(text)


def likeness(fingerprints: Column | str, others: Column | str) -> Column:
    """How much of the first text the second holds, 0 to 1, by their fingerprints."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([containment(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compared(fingerprints, others)


def compare_texts(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``rows`` with ``fingerprint`` of ``text`` and, for each other text column, its fingerprint and likeness.

    ``others`` maps a name to a column; its results are ``<name>_fingerprint`` and ``near_<name>``. All are
    computed together, so that each task needs one Python worker and fingerprints are not sent back to it.
    """
    names = ["fingerprint", *(f"{name}_fingerprint" for name in others), *(f"near_{name}" for name in others)]
    kinds = ["string"] * (len(others) + 1) + ["double"] * len(others)

    @F.arrow_udf(", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
    def compared(*columns: pa.Array) -> pa.Array:
        own = _retained_in(columns[0])
        prints, near = [_encoded(own)], []
        for column in columns[1:]:
            found = _retained_in(column)
            prints.append(_encoded(found))
            near.append(pa.array([_share(a, b) for a, b in zip(own, found)], pa.float64()))
        return pa.StructArray.from_arrays(prints + near, names)

    found = rows.withColumn("_compared", compared(text, *others.values()))
    return found.withColumns({name: F.col("_compared")[name] for name in names}).drop("_compared")
