"""Readers: CSV edge cases, positional binding, and a season load from raw CSV files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.plans import jobs, maintenance
from crease.sources import csv as csv_io
from crease.sources.raw import read_raw, read_raw_tables
from crease.sources.schemas import RAW_TABLES, TEAM_SCHEMA

SMALL = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("key", T.DecimalType(10, 0)),
        T.StructField("name", T.StringType()),
    ]
)


def _csv(text: bytes) -> str:
    folder = Path(tempfile.mkdtemp(prefix="crease-csv-"))
    (folder / "part.csv").write_bytes(text)
    return str(folder)


def test_typed_read_edge_cases(spark):
    # Made-up rows: the header names are wrong on purpose, binding is by position.
    path = _csv(
        b"a,b,c,d\n"
        b"1,TRUE,12,Asha\n"
        b"2,0,33598700006,NULL\n"
        b"NULL,false,7,\xa0bad byte\n"
        b"4,true\n"
        b"5,false,3,Cy,extra\n"
        b'6,true,4,"Smith, J ""Jr"""\n'
    )
    rows = csv_io.read_csv_typed(spark, path, SMALL).orderBy(F.col("id").asc_nulls_last()).collect()
    assert [tuple(r) for r in rows] == [
        (1, True, 12, "Asha"),
        (2, None, None, "NULL"),
        (4, True, None, None),
        (5, False, 3, "Cy"),
        (6, True, 4, 'Smith, J "Jr"'),
        (None, False, 7, "\ufffdbad byte"),
    ]


def test_lenient_booleans(spark):
    path = _csv(b"id,flag,key,name\n1,1,1,a\n2,0,2,b\n3,yes,3,c\n4,maybe,4,d\n")
    flags = [r.flag for r in csv_io.read_csv_typed(spark, path, SMALL, lenient_booleans=True).orderBy("id").collect()]
    assert flags == [True, False, True, None]
    strict = [r.flag for r in csv_io.read_csv_typed(spark, path, SMALL).orderBy("id").collect()]
    assert strict == [None, None, None, None]


def test_untyped_and_headerless_reads(spark):
    path = _csv(b"x,y\n1,\n,b\n")
    untyped = csv_io.read_csv_untyped(spark, path)
    assert untyped.columns == ["x", "y"] and all(isinstance(f.dataType, T.StringType) for f in untyped.schema)
    assert sorted(map(tuple, untyped.collect()), key=repr) == sorted([("1", None), (None, "b")], key=repr)
    headerless = csv_io.read_csv_headerless(spark, path)
    assert headerless.columns == ["_c0", "_c1"] and headerless.count() == 3


def test_parquet_binds_by_position_and_types(spark):
    folder = Path(tempfile.mkdtemp(prefix="crease-bind-"))
    spark.createDataFrame([(0, "1", "Reds")], "a int, b string, c string").write.parquet(str(folder / "team.parquet"))
    df = read_raw(spark, str(folder), "team")
    assert df.schema == TEAM_SCHEMA
    assert tuple(df.collect()[0]) == (0, 1, "Reds")


def test_season_load_from_raw_csv_matches_parquet(spark, sf_tiny):
    csv_dir = Path(tempfile.mkdtemp(prefix="crease-rawcsv-"))
    for table in RAW_TABLES:
        (
            read_raw(spark, sf_tiny, table.name)
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(str(csv_dir / f"{table.name}.csv"))
        )
    from_csv = jobs.process_season(spark, str(csv_dir), tempfile.mkdtemp(prefix="crease-root-"), 2012, fmt="csv")
    from_parquet = jobs.process_season(spark, sf_tiny, tempfile.mkdtemp(prefix="crease-root-"), 2012)
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))


def test_flags_written_as_digits_load_in_a_season(spark, sf_tiny):
    csv_dir = Path(tempfile.mkdtemp(prefix="crease-flagcsv-"))
    for table in RAW_TABLES:
        df = read_raw(spark, sf_tiny, table.name)
        flags = {f.name: F.col(f.name).cast("int") for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)}
        df.withColumns(flags).write.option("header", True).option("escape", '"').csv(str(csv_dir / f"{table.name}.csv"))
    raw = read_raw_tables(spark, str(csv_dir), "csv", lenient_booleans=True, multi_line=True)
    reports = []
    for tables, stored_as in ((raw, "orc"), (None, "parquet")):
        root = tempfile.mkdtemp(prefix="crease-root-")
        jobs.refresh_season(spark, sf_tiny, root, 2012, raw_tables=tables, stored_as=stored_as)
        reports.append(jobs.stored_report(spark, root, "report2", 2012, stored_as).collect())
    assert sorted(reports[0]) == sorted(reports[1])
    assert sum(r.total_wickets for r in reports[0]) > 0


def test_format_without_safe_season_replacement_is_refused_before_any_write(spark, sf_tiny):
    root = Path(tempfile.mkdtemp(prefix="crease-root-"))
    with pytest.raises(ValueError, match="cannot be replaced safely"):
        jobs.refresh_season(spark, sf_tiny, str(root), 2012, stored_as="delta")
    assert not list(root.iterdir())


def test_text_profile_shows_values_that_a_typed_read_loses(spark):
    # Made-up files; the team id 'N/A' fits no number column.
    csv_dir = Path(tempfile.mkdtemp(prefix="crease-textcsv-"))
    for table in RAW_TABLES:
        names = ",".join(table.schema.names)
        row = "1,N/A, Reds " if table.name == "team" else "," * (len(table.schema) - 1)
        (csv_dir / f"{table.name}.csv").write_text(f"{names}\n{row}\n")
    profile = maintenance.profile_csv_files(spark, str(csv_dir), tempfile.mkdtemp(prefix="crease-root-"))
    team = {r.attribute: r for r in profile.where("table_name = 'team'").collect()}
    assert (team["team_id"].top_value, team["team_id"].missing_count) == ("N/A", 0)
    assert team["team_name"].max_value == " Reds "
    assert profile.count() == sum(len(t.schema) for t in RAW_TABLES)
