"""Fingerprints of texts of very unequal length, on texts made up here."""

from __future__ import annotations

import random

import pytest

from crease.llm import fingerprints


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def found(spark):
    part, long_text = prose(400, 1), prose(20_000, 2)
    texts = [
        (0, part, long_text + " " + part), (1, part.upper(), part), (2, part, prose(400, 3)), (3, None, ""), (4, "", part), (5, "one", "one"),
        (6, "one", "two"), (7, part[: len(part) // 2] + long_text[: len(part) // 2], part), (8, "é" * 50, "é" * 60),
    ]
    rows = spark.createDataFrame(texts, "doc_id long, text string, other string")
    return {r.doc_id: r for r in fingerprints.compare_texts(rows, "text", {"other": "other"}).collect()}


def test_containment_whatever_the_lengths(found):
    likeness = {k: r.near_other for k, r in found.items()}
    assert likeness[0] > 0.99 and likeness[1] == 1 and likeness[2] < 0.02
    assert likeness[7] == pytest.approx(0.5, abs=0.12)
    assert (likeness[3], likeness[4], likeness[5], likeness[6]) == (1, 0, 1, 0) and likeness[8] == 1


def test_equal_texts_have_equal_fingerprints_and_short_texts_have_one(found):
    assert found[0].fingerprint == found[2].fingerprint == found[1].other_fingerprint
    assert found[5].fingerprint == found[5].other_fingerprint != found[6].other_fingerprint
    assert len(fingerprints.decode(found[5].fingerprint)) == 1 and found[3].fingerprint == found[4].fingerprint == ""


def test_the_union_stands_for_both_texts(found):
    both = fingerprints.merge(found[2].fingerprint, found[2].other_fingerprint)
    assert fingerprints.containment(found[2].fingerprint, both) == fingerprints.containment(found[2].other_fingerprint, both) == 1


def test_an_empty_table(spark):
    rows = spark.createDataFrame([], "text string, other string")
    assert fingerprints.compare_texts(rows, "text", {"other": "other"}).collect() == []


def test_a_comparison_runs_in_one_python_worker_per_task(spark):
    rows = spark.createDataFrame([("a text", "another", "a third")], "text string, other string, third string")
    plan = fingerprints.compare_texts(rows, "text", {"other": "other", "third": "third"})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
