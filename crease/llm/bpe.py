"""Byte-level BPE encoding and decoding of document texts, in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round looks up the rank of every adjacent pair
by binary search over the sorted pair keys of the merge table, takes the lowest rank in each word and
merges all its occurrences at once; words without a further merge leave the array. Texts are cut into
words by comparing the character classes of neighbours, also over flat arrays. Words met before are
found by a 64-bit hash in a bounded cache, so frequent words are merged once per worker.

Defined results: a NULL or empty text has no ids; texts of any length are encoded whole; repeated
rows are encoded alike; an empty table gives an empty result. Other columns of the input do not
matter to the result, whatever their names.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.hashing import span_hashes

CACHED_WORDS = 400_000
SLICE_CHARS = 250_000
SLICE_IDS = 250_000
_NO_RANK = np.iinfo(np.int64).max
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
#: Letters that, after an apostrophe at the start of a word, form a word of their own with it.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@functools.cache
def character_classes() -> np.ndarray:
    """White space, letter, digit or other, for every code point."""
    points = np.setdiff1d(np.arange(0x110000, dtype="<u4"), np.arange(0xD800, 0xE000))
    text, classes = points.tobytes().decode("utf-32-le"), np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+")):
        for m in regex.finditer(pattern, text):
            classes[points[m.start() : m.end()]] = kind
    return classes


def word_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the first character of every word in joined texts, ``bounds`` being the texts' limits.

    A word is a run of letters, of digits or of other marks, with one space before it if there is
    one; a contraction; or white space, the last character of which goes to what follows.
    """
    n, kind = len(points), character_classes()[points]
    opens = np.zeros(n + 1, bool)
    opens[bounds] = True
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    blank = kind == _SPACE
    starts = np.where(
        blank,
        (before != _SPACE) | ((after != _SPACE) & ~opens[1:]),
        np.where(before == _SPACE, np.roll(points, 1) != 0x20, before != kind),
    )
    starts = np.append(starts, True) | opens
    marks = np.flatnonzero((points == ord("'")) & starts[:-1])
    ends = bounds[np.searchsorted(bounds, marks, "right")] if len(marks) else marks
    for letters in CONTRACTIONS:
        fits = marks + len(letters) < ends
        for k, letter in enumerate(letters, 1):
            fits[fits] = points[marks[fits] + k] == ord(letter)
        starts[marks[fits] + 1] = False
        starts[marks[fits] + 1 + len(letters)] = True
    return starts[:-1]


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary file."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def ragged_take(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces ``values[offsets[r]:offsets[r + 1]]`` for all rows r, joined, and their bounds."""
    lengths = offsets[rows + 1] - offsets[rows]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(offsets[rows] - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds


class BytePairEncoder:
    """Encoder and decoder for the byte-level vocabulary of a ``tokenizer.json`` file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max(*vocab.values(), *self.special.values()) + 1
        characters = byte_characters()
        self._byte_ids = np.array([vocab[c] for c in characters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        to_byte = {c: b for b, c in enumerate(characters)}
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._byte_offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        """Start the cache anew, with the special tokens only."""
        self._ids, self._offsets = np.array([*self.special.values()], np.int32), np.arange(len(self.special) + 1)
        points = np.frombuffer("".join(self.special).encode("utf-32-le"), "<u4")
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in self.special])]).astype(np.int64)
        self._remember(span_hashes(points, bounds[:-1], bounds[1:]), np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def _remember(self, fresh: np.ndarray, hashes: np.ndarray, codes: np.ndarray) -> None:
        hashes = np.concatenate([hashes, fresh])
        codes = np.concatenate([codes, len(codes) + np.arange(len(fresh))])
        order = np.argsort(hashes)
        self._hashes, self._codes = hashes[order], codes[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self._hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return self._codes[at], self._hashes[at] == hashes

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word, joined, and the bounds of each word's ids."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), _NO_RANK)
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            found = (self._keys[at] == key) & (owner[:-1] == owner[1:])
            rank[:-1][found] = self._ranks[at[found]]
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            ended = lowest == _NO_RANK
            done.append((owner[ended], symbols[ended]))
            chosen = (rank == lowest) & ~ended
            # In a run such as "aaaa" every pair is chosen; those at even places do not overlap.
            places = np.flatnonzero(chosen)
            run_start = np.ones(len(places), bool)
            run_start[1:] = np.diff(places) > 1
            first = places[run_start][np.cumsum(run_start) - 1] if len(places) else places
            places = places[(places - first) % 2 == 0]
            symbols[places] = self._merged[rank[places]]
            keep = ~ended
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        counts = np.bincount(owner, minlength=len(words))
        return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.concatenate([[0], np.cumsum(counts)])

    def encode_batch(self, texts: Iterable[str | None], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and the bounds of each text's ids.

        With ``special`` on, the strings of special tokens in a text become their ids; else they are
        ordinary text.
        """
        if len(self._codes) > CACHED_WORDS:
            self._forget()
        units, of_special, counts = [], [], [0]
        for text in texts:
            text = text or ""
            if special and self._at_special and any(s in text for s in self.special):
                parts = self._at_special.split(text)
                of_special += range(len(units) + 1, len(units) + len(parts), 2)
                units += parts
            else:
                units.append(text)
            counts.append(len(units))
        joined = "".join(units)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        bounds = np.concatenate([[0], np.cumsum([len(u) for u in units])]).astype(np.int64)
        marked = word_starts(points, bounds)
        for k in of_special:
            marked[bounds[k] + 1 : bounds[k + 1]] = False
        starts = np.flatnonzero(marked)
        ends = np.append(starts[1:], len(points))[: len(starts)]
        hashes = span_hashes(points, starts, ends)
        codes, found = self._find(hashes)
        if not found.all():
            missing = np.flatnonzero(~found)
            fresh, first = np.unique(hashes[missing], return_index=True)
            first = missing[first]
            ids, limits = self.merge_words([joined[a:b].encode() for a, b in zip(starts[first], ends[first])])
            self._offsets = np.concatenate([self._offsets, self._offsets[-1] + limits[1:]])
            self._ids = np.concatenate([self._ids, ids])
            self._remember(fresh, self._hashes, self._codes)
            codes[missing] = self._find(hashes[missing])[0]
        out, word_bounds = ragged_take(self._ids, self._offsets, codes)
        return out, word_bounds[np.searchsorted(starts, bounds[counts])]

    def token_bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that all ids stand for, joined, and the bounds of each id's bytes."""
        return ragged_take(self._bytes, self._byte_offsets, ids)

    def decode_batch(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of joined ids, given the bounds of each text's ids."""
        texts, row = [], 0
        while row < len(bounds) - 1:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_IDS, "right")) - 1)
            data, at = self.token_bytes(ids[bounds[row] : bounds[end]])
            raw, at = data.tobytes(), at[bounds[row : end + 1] - bounds[row]]
            texts += [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]
            row = end
        return texts


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def slices(texts: list[str | None], most: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``most`` characters together; a longer text stands alone."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: Column | str = "text") -> DataFrame:
    """``key`` and ``token_ids array<int>`` for every row of ``docs``.

    ``tokenizer_file`` must be readable on every executor, as the tokenizer libraries expect.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            row = 0
            for part in slices(batch.column(1).to_pylist()):
                ids, bounds = encoder.encode_batch(part)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)), lists], ["key", "token_ids"])
                row += len(part)

    text = F.col(text) if isinstance(text, str) else text
    rows = docs.select(F.col(key).alias("key"), text.alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, token_ids array<int>").withColumnRenamed("key", key)


def digest_round_trip(encoded: DataFrame, tokenizer_file: str, key: str = "doc_id") -> DataFrame:
    """Per encoded row the number of ids, and SHA-256 digests of the ids and of the decoded text.

    Ids are digested as little-endian unsigned 32-bit integers, the text as UTF-8.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            lists = batch.column(1)
            bounds = np.asarray(lists.offsets, np.int64)
            ids = np.asarray(lists.values, np.int32)
            raw = ids.astype("<u4").tobytes()
            of_ids = [hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
            of_text = [hashlib.sha256(t.encode()).hexdigest() for t in encoder.decode_batch(ids, bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = encoded.select(F.col(key).alias("key"), "token_ids")
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digest, schema).withColumnRenamed("key", key)


def encode_corpus(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; one row of counts and digests per document."""
    from crease.llm.settings import tokenizer_path

    path = tokenizer_path(tokenizer_file)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return digest_round_trip(encode_documents(docs, path), path)
