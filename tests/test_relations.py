"""References, dependencies and associations between columns against plain loops over the same rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from crease.operators import relations
from crease.operators.match_stats import batting_survival
from crease.reference_sql import sql_text
from crease.sources.raw import read_raw, read_raw_tables
from tests.oracle import assert_same_result

ROWS = [(1, "a", "x", None, 7), (2, "a", "x", None, 7), (3, "b", "y", 1, 7), (4, "b", None, 1, 7), (4, "b", None, 1, 7), (5, None, "x", 2, 7), (6, "c", "x", 2, 7)]
SCHEMA = "id int, `a.b` string, word string, number int, same int"


def plain_dependencies(rows: list[tuple], names: list[str]) -> set:
    found: dict[str, list[frozenset]] = {name: [] for name in names}
    for size in range(len(names)):
        for columns in combinations(range(len(names)), size):
            for k, name in enumerate(names):
                if k in columns or any(known <= set(columns) for known in found[name]):
                    continue
                if len({tuple(r[c] for c in columns) for r in rows}) == len({tuple(r[c] for c in (*columns, k)) for r in rows}):
                    found[name].append(frozenset(columns))
    return {(tuple(names[c] for c in sorted(known)), name) for name, sets in found.items() for known in sets}


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], []])
def test_dependencies_of_small_tables(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    found = relations.functional_dependencies(df).collect()
    assert len(found) == len({(tuple(r["determinant"]), r["dependent"]) for r in found})
    assert {(tuple(r["determinant"]), r["dependent"]) for r in found} == (plain_dependencies(rows, df.columns) if rows else set())


def test_dependencies_of_part_of_the_match_list(spark, odd_dir):
    df = read_raw(spark, odd_dir, "match_details").select("match_id", "team1", "season_year", "venue_name", "city_name", "win_type", "toss_name", "country_id")
    found = {(tuple(r["determinant"]), r["dependent"]) for r in relations.functional_dependencies(df).collect()}
    assert found == plain_dependencies([tuple(r) for r in df.collect()], df.columns)


def test_associations_of_columns(spark, odd_dir):
    df = read_raw(spark, odd_dir, "player_match").select("season_year", "player_team", "role_desc", "batting_status", "playermatch_key")
    rows = [tuple(r) for r in df.collect()]
    entropy = lambda *columns: -sum(n / len(rows) * math.log(n / len(rows)) for n in Counter(tuple(r[c] for c in columns) for r in rows).values())
    found = {(r["attribute"], r["target"]): (r["mutual_information"], r["explained"]) for r in relations.column_associations(df).collect()}
    assert len(found) == 20
    for (a, b), (shared, explained) in found.items():
        x, y = df.columns.index(a), df.columns.index(b)
        expected = entropy(x) + entropy(y) - entropy(x, y)
        assert shared == pytest.approx(expected, abs=1e-9)
        assert explained == (pytest.approx(expected / entropy(y), abs=1e-9) if entropy(y) else None)


def test_associations_of_determined_and_constant_columns(spark):
    found = {(r["attribute"], r["target"]): tuple(r)[2:] for r in relations.column_associations(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert found["id", "word"][1] == pytest.approx(1) and found["word", "same"] == (0, None) and found["same", "word"] == (0, 0)
    assert relations.column_associations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_references_between_the_raw_tables(spark, odd_dir):
    tables = read_raw_tables(spark, odd_dir)
    rows = {name: [tuple(r) for r in df.collect()] for name, df in tables.items()}
    text = lambda v: str(v).lower() if isinstance(v, bool) else str(v)
    values = {(t, c): {text(r[k]) for r in rows[t] if r[k] is not None} for t, df in tables.items() for k, c in enumerate(df.columns)}
    keys = [(t, c) for (t, c), held in values.items() if held and len(held) >= 0.95 * len(set(rows[t]))]
    expected = {
        (*column, *key, len(held), len(held & values[key]), len(values[key]))
        for column, held in values.items() for key in keys
        if held and column[0] != key[0] and len(held & values[key]) >= 0.95 * len(held)
    }
    found = [tuple(r) for r in relations.find_references(tables).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert ("player_match", "player_id", "player", "player_id") in {r[:4] for r in found}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_batting_survival(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_result(batting_survival(read_raw(spark, source_dir, "ball_by_ball")), source_dir, sql_text("batting_survival"), places=12)


def test_dependencies_of_many_independent_columns(spark):
    # One row of zeros and one row per column that differs from it there alone; the last column copies the first.
    width = 18
    rows = [tuple(int(k == at) for k in range(width)) for at in range(width + 1)]
    names = [f"c{k}" for k in range(width)]
    df = spark.createDataFrame([(*r, r[0]) for r in rows], ", ".join(f"{n} int" for n in [*names, "copy"]))
    found = {(tuple(r["determinant"]), r["dependent"]) for r in relations.functional_dependencies(df).collect()}
    assert found == {(("c0",), "copy"), (("copy",), "c0")}


def test_associations_of_a_wide_table(spark):
    names = [f"c{k}" for k in range(60)]
    df = spark.createDataFrame([tuple(str(row % (k % 3 + 1)) for k in range(60)) for row in range(12)], names).coalesce(1)
    found = {(r["attribute"], r["target"]): r["explained"] for r in relations.column_associations(df).collect()}
    assert len(found) == 60 * 59
    assert found["c0", "c3"] is None and found["c1", "c4"] == pytest.approx(1) and found["c1", "c2"] == pytest.approx(0)
