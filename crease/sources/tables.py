"""Stored tables: whole-table overwrite, and season-partitioned tables that are replaced one
season at a time.

A season-partitioned table is a folder with one ``<column>=<season>`` sub-folder per season
(the layout Spark's partition discovery reads). Writing season S rewrites only S's folder, through
Spark's own overwrite, so other seasons never change, a rerun converges to the same files, and a
season whose new content is empty is left with no rows (a dynamic partition overwrite would keep
the old ones). Writing several seasons at once uses Spark's dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Formats whose tables are plain folders of files, so that one season's folder can be replaced alone.
SEASON_FORMATS = ("parquet", "orc")


#: Seasons that one task writes side by side; it sorts its rows only if it meets more.
OPEN_SEASONS = 50
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_lock, _writing = Lock(), {"n": 0}


@contextmanager
def _seasons_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open per season, so that they need not sort whole rows by season first.

    Tables are written from several threads, so the setting stays until the last of them is done. One that
    the session has made itself is left alone.
    """
    with _lock:
        if not _writing["n"] and spark.conf.get(_WRITERS, "0") == "0":
            spark.conf.set(_WRITERS, str(OPEN_SEASONS))
            _writing["set"] = 1
        _writing["n"] += 1
    try:
        yield
    finally:
        with _lock:
            _writing["n"] -= 1
            if not _writing["n"] and _writing.pop("set", 0):
                spark.conf.unset(_WRITERS)


def check_season_format(fmt: str) -> str:
    """``fmt`` if one season of a table stored in it can be replaced safely.

    A format that keeps a log of its table's files would take a season's folder for a table of its own.
    """
    if fmt.lower() not in SEASON_FORMATS:
        raise ValueError(f"one season cannot be replaced safely in format {fmt!r}; use one of {SEASON_FORMATS}")
    return fmt


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    seasons: Iterable[int] | None = None,
    replace: str = "partitions",
    fmt: str = "parquet",
) -> None:
    """Store ``df`` at ``path``.

    * no ``partition_by``: the table is replaced;
    * ``partition_by`` with ``seasons``: each listed season's partition is replaced by the rows of
      ``df`` for it (possibly none), all in one pass over ``df``; all other seasons are kept;
    * ``partition_by`` without ``seasons``: the seasons present in ``df`` are replaced
      (``replace="partitions"``), or the whole table is (``replace="table"``).
    """
    if partition_by is None:
        df.write.mode("overwrite").format(fmt).save(path)
        return
    if replace not in ("partitions", "table"):
        raise ValueError("replace must be 'partitions' or 'table'")
    if replace == "partitions":
        check_season_format(fmt)
    if seasons is not None and replace == "partitions":
        _replace_seasons(df, path, partition_by, sorted(set(seasons)), fmt)
        return
    mode = "dynamic" if replace == "partitions" else "static"
    with _seasons_side_by_side(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(partition_by)
            .format(fmt)
            .save(path)
        )


def _replace_seasons(df: DataFrame, path: str, partition_by: str, seasons: list[int], fmt: str) -> None:
    """Replace the partitions of ``seasons`` by their rows of ``df``; one without rows is left empty."""

    def replace_one(season: int, rows: DataFrame) -> None:
        rows.drop(partition_by).write.mode("overwrite").format(fmt).save(partition_path(path, partition_by, season))

    if len(seasons) == 1:
        replace_one(seasons[0], df.where(F.col(partition_by) == seasons[0]))
        return
    # Spark leaves a season alone that has no rows to write: its files are those of before, if any. Counting
    # rows on their way to the writer would tell as well, but takes about as long as writing them.
    before = _season_files(df, path, partition_by, fmt)
    writer = df.where(F.col(partition_by).isin(seasons)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with _seasons_side_by_side(df.sparkSession):
        writer.partitionBy(partition_by).format(fmt).save(path)
    after = _season_files(df, path, partition_by, fmt)
    for season in seasons:
        if after.get(season, set()) <= before.get(season, set()):
            replace_one(season, df.limit(0))


def _season_files(df: DataFrame, path: str, partition_by: str, fmt: str) -> dict[int, set[str]]:
    """The files of each season of the table at ``path``; every write gives its files new names."""
    try:
        files = df.sparkSession.read.format(fmt).schema(df.schema).load(path).inputFiles()
    except AnalysisException:
        return {}
    found: dict[int, set[str]] = {}
    for file in files:
        folder = file.rsplit("/", 2)[1]
        if folder.startswith(f"{partition_by}=") and folder.removeprefix(f"{partition_by}=").isdigit():
            found.setdefault(int(folder.removeprefix(f"{partition_by}=")), set()).add(file)
    return found


def partition_path(path: str, partition_by: str, season: int) -> str:
    return f"{path.rstrip('/')}/{partition_by}={int(season)}"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    partition_by: str | None = None,
    season: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table, optionally one season of it.

    With ``schema`` the columns come back in the schema's order (Spark would put the partition
    column last) and an empty table can be read. The season filter prunes partitions, so only that
    season's files are listed and read.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select([F.col(f.name) for f in schema.fields])
    if season is not None:
        if partition_by is None:
            raise ValueError("season needs partition_by")
        df = df.where(F.col(partition_by) == season)
    return df
