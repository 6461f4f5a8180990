"""Chat conversations as token ids with a loss mask, assembled from separately encoded segments.

Every turn becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``, a line break.
Turn marks are reserved ids above the vocabulary, spliced between segments that are encoded on their
own, so no text can produce one. Control strings that occur in a text are escaped as well, which keeps
the written form unambiguous: each ``<|``, with any backslashes between, gets one backslash more.

A formatted conversation is one row per turn, so its length has no limit.

Defined results: a NULL role or text is empty; a NULL turn number comes first; turns with equal numbers
are ordered by role and ids, repeated rows stay; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.bpe import load_encoder, slices

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LOSS_ROLE = "assistant"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Make control strings in a text harmless; ``unescape`` gives the text back."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_conversations(turns: DataFrame, tokenizer_file: str, loss_role: str = LOSS_ROLE) -> DataFrame:
    """One row per turn of ``turns(conv_id, turn, role, text)`` with its ids and loss spans.

    Turns are encoded where they lie, before any exchange. ``loss_mask`` is 1 for the ids of a text
    that ``loss_role`` says, and ``n_chars`` the length of the turn as written.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        marks = np.array([encoder.size, encoder.size + 1], np.int32)
        for batch in batches:
            roles, row = batch.column(2).to_pylist(), 0
            for part in slices(batch.column(3).to_pylist()):
                said = [escape(t or "") for t in part]
                heads = [escape(r or "") + "\n" for r in roles[row : row + len(part)]]
                ids, bounds = encoder.encode_batch([s for pair in zip(heads, said) for s in (*pair, "\n")], special=False)
                # Each turn: start mark, head, text, end mark, line break.
                sizes = np.ones((len(part), 5), np.int64)
                sizes[:, [1, 2, 4]] = np.diff(bounds).reshape(-1, 3)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                first = edges[:-1].reshape(-1, 5)
                out = np.zeros(edges[-1], np.int32)
                is_mark = np.zeros(edges[-1], bool)
                is_mark[first[:, [0, 3]]] = True
                out[is_mark] = np.tile(marks, len(part))
                out[~is_mark] = ids
                steps = np.zeros(edges[-1] + 1, np.int8)
                trained = np.array([(r or "") == loss_role for r in roles[row : row + len(part)]], bool) & (sizes[:, 2] > 0)
                steps[first[trained, 2]] += 1
                steps[first[trained, 3]] -= 1
                mask = np.cumsum(steps[:-1], dtype=np.int8)
                limits = pa.array(np.append(first[:, 0], edges[-1]), pa.int32())
                length = [len(TURN_START) + len(h) + len(s) + len(TURN_END) + 1 for h, s in zip(heads, said)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(part)),
                        batch.column(1).slice(row, len(part)),
                        batch.column(2).slice(row, len(part)),
                        pa.ListArray.from_arrays(limits, pa.array(out)),
                        pa.ListArray.from_arrays(limits, pa.array(mask)),
                        pa.array(length, pa.int64()),
                    ],
                    ["conv_id", "turn", "role", "token_ids", "loss_mask", "n_chars"],
                )
                row += len(part)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(
        assemble, "conv_id long, turn long, role string, token_ids array<int>, loss_mask array<tinyint>, n_chars long"
    )


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read conversations from their ids and masks alone, and return counts and digests of each.

    The turns of a conversation pass one by one through running digests, so a conversation of any
    length takes bounded memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        current: int | None = None
        n_turns = loss_chars = n_chars = 0
        turns, loss = hashlib.sha256(), hashlib.sha256()

        def row() -> list:
            return [current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), n_chars]

        for batch in batches:
            ended = []
            ids, bounds = np.asarray(batch.column(1).values), np.asarray(batch.column(1).offsets, np.int64)
            mask = np.asarray(batch.column(2).values).astype(bool)
            plain = ids < encoder.size
            kept = np.concatenate([[0], np.cumsum(plain)])
            written = encoder.decode_batch(ids[plain], kept[bounds])
            trained = encoder.decode_batch(ids[mask], np.concatenate([[0], np.cumsum(mask)])[bounds])
            for conv, text, learnt, length in zip(batch.column(0).to_pylist(), written, trained, batch.column(3).to_pylist()):
                if conv != current:
                    if n_turns:
                        ended.append(row())
                    current, n_turns, loss_chars, n_chars = conv, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                role, _, said = text[:-1].partition("\n")
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                learnt = unescape(learnt)
                loss.update(learnt.encode())
                n_turns, loss_chars, n_chars = n_turns + 1, loss_chars + len(learnt), n_chars + length
            if ended:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in ended], schema)
        if n_turns:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row()))], schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "token_ids")
    return ordered.select("conv_id", "token_ids", "loss_mask", "n_chars").mapInArrow(digest, columns)
