"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("team", "player", "match_details", "player_match", "ball_by_ball")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = Path(source_dir) / f"{name}.parquet"
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cursor = con.execute(sql)
        names = [d[0] for d in cursor.description]
        return names, cursor.fetchall()
    finally:
        con.close()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, Decimal):
        return round(float(value), places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), places)
    return value


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_result(df, source_dir: str, sql: str, places: int = 6, ordered_by: list[int] | None = None):
    """Same column names and the same multiset of rows; floats compared to ``places`` decimals."""
    names, expected = duckdb_rows(source_dir, sql)
    got_names, got = spark_rows(df)
    assert got_names == names, f"columns differ: {got_names} != {names}"
    want, have = normalise(expected, places), normalise(got, places)
    missing = want - have
    extra = have - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    )
    return got
