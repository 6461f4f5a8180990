"""Nearest names against a comparison of all pairs, on names made up here."""

from __future__ import annotations

import random

from crease.operators.name_matching import nearest_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_finds_all_nearest_names(spark):
    draw = random.Random(5)
    make = lambda n: "".join(draw.choices("abé ", k=n))
    names = ["", "a", "Ab", "  Émile Roux ", "Émile  Roux", "x" * 120] + [make(draw.randint(1, 12)) for _ in range(150)]
    listed = [(k, n) for k, n in enumerate(names)] + [(900, "emile roux"), (901, None), (900, "emile roux")]
    written = ["", None, "émile rou", "x" * 118 + "y", "zzzzzz", "Ab "] + [make(draw.randint(0, 13)) for _ in range(150)]
    plain = lambda name: name.strip(" ").lower()
    expected = set()
    for own in {w for w in written if w is not None}:
        distances = [(edits(plain(own), plain(name)), key, name) for key, name in set(listed) if name is not None]
        least = min(distances)[0]
        expected |= {(own, key, name, d) for d, key, name in distances if d == least} if least <= 2 else {(own, None, None, None)}
    frame = spark.createDataFrame([(w,) for w in written], "written_name string")
    found = [tuple(r) for r in nearest_names(frame, spark.createDataFrame(listed, "player_id long, player_name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_without_a_list_every_name_has_one_row(spark):
    written = spark.createDataFrame([("a",), ("a",)], "written_name string")
    found = nearest_names(written, spark.createDataFrame([], "player_id long, player_name string")).collect()
    assert [tuple(r) for r in found] == [("a", None, None, None)]
