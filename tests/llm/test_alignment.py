"""Token alignment against a plain walk over both token lists, on texts made up here."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from crease.llm import alignment, bpe
from crease.llm.settings import tokenizer_path

TEXTS = [
    None, "", "a", "The cat sat on the mat.", "The cat sat on the mat.", "x<|endoftext|>y </s> <0x41>", "Été 中文 \U0001f600\n\n\t tab",
    "a ▁ b", "antidisestablishmentarianism " * 60, "\x00\x01", "du du du " * 4000,
]
FILES = tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model")


def plain_alignment(text: str | None):
    """Groups and links by walking along both lists; None if a tokenizer changes the text."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    if not text:
        return None
    byte_of = {c: b for b, c in enumerate(bpe.byte_characters())}
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    i = j = end_a = end_b = 0
    links, groups, sides = [], [], ([], [])
    while i < len(a):
        links.append((a[i], b[j]))
        x, y = end_a + len(bytes_a[i]), end_b + len(bytes_b[j])
        if x <= y:
            sides[0].append(a[i])
            i, end_a = i + 1, x
        if y <= x:
            sides[1].append(b[j])
            j, end_b = j + 1, y
        if x == y:
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            sides = ([], [])
    return len(a), len(b), groups, links


@pytest.mark.parametrize("carried_share", [alignment.CARRIED_SHARE, 0.01, 2.0])
def test_equals_a_plain_walk_however_many_pairs_are_carried(spark, monkeypatch, carried_share):
    monkeypatch.setattr(alignment, "CARRIED_SHARE", carried_share)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)] + [(None, "a", 1)], "doc_id long, text string, codes int")
    plain = [plain_alignment(t) for t in [*TEXTS, "a"]]
    counts = Counter(link for p in plain if p for link in p[3])
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = {}
    for key, p in zip([*range(len(TEXTS)), None], plain):
        expected[key] = (0, 0, 0, 0, "", 0, 0)
        if p:
            n_a, n_b, groups, links = p
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            best = sum(counts[link] == highest[link[1]] for link in links)
            expected[key] = (n_a, n_b, len(groups), len(links), digest, best, sum(counts[link] for link in links))
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, *FILES).collect()}
    assert found == expected and expected[7] == expected[0] and expected[3][0] > 0


def test_an_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
