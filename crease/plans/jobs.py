"""Storing jobs: land the raw files, load a season, publish its reports, refresh, backfill.

Every job works under one storage root with three zones - ``raw``, ``processed`` and
``presentation`` - and returns what it stored, read back from storage, as rows of
``(zone, table_name, row_count)``. Each stored table is written by one overwrite of its own
target, so a job stopped at any point and run again ends with the same tables as one clean run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators import cleaning, reports
from crease.sources import schemas
from crease.sources.schemas import schema_of
from crease.sources.raw import read_raw
from crease.sources.tables import check_season_format, read_table, write_table

RAW, PROCESSED, PRESENTATION = "raw", "processed", "presentation"

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def zone_path(root: str, zone: str, table_name: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{table_name}"


@dataclass(frozen=True)
class Report:
    """A stored season report: its table name, schema and how it is computed from the processed
    tables, for every season that they hold."""

    table_name: str
    schema: T.StructType
    compute: Callable[[dict[str, DataFrame]], DataFrame]


REPORTS: tuple[Report, ...] = (
    Report(
        "report1",
        schema_of("player_name string, season_year int, total_runs bigint"),
        lambda t: reports.runs_by_batter(t["deliveries"], t["matches"], t["player_matches"], t["players"], same_season=True),
    ),
    Report(
        "report2",
        schema_of(
            "player_name string, avg_runs_per_ball double, total_wickets bigint, season_year int, wickets_taken bigint"
        ),
        lambda t: reports.bowler_economy_by_season(t["deliveries"], t["player_matches"], t["players"]),
    ),
    Report(
        "report3",
        schema_of(
            "match_id bigint, toss_winner string, toss_name string, match_winner string, "
            "match_outcome string, season_year int"
        ),
        lambda t: reports.toss_impact_by_season(t["matches"]),
    ),
    Report(
        "report4",
        schema_of(
            "player_name string, avg_runs_in_wins double, innings_played bigint, season_year int, matches_batted bigint"
        ),
        lambda t: reports.runs_in_wins_by_season(t["deliveries"], t["player_matches"], t["players"], t["matches"]),
    ),
    Report(
        "report5",
        schema_of("venue_name string, average_score double, highest_score bigint, season_year int"),
        lambda t: reports.venue_scores_by_season(t["deliveries"], t["matches"]),
    ),
)


def _counts(spark: SparkSession, rows: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``(zone, table_name, row_count)`` of each stored DataFrame, as one small DataFrame."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "row_count"
        )
        for zone, name, df in rows
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return spark.createDataFrame(result.collect(), COUNT_SCHEMA)


def run_together(actions: list[Callable[[], None]]) -> None:
    """Run independent Spark actions as concurrent jobs and wait for all of them.

    Small jobs (one season of one table) do not fill a cluster on their own; submitted together they
    share it. The first failure is raised once every action has finished.
    """
    if len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
    for future in futures:
        future.result()


def land_raw_tables(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Store each raw file, bound to its fixed schema by position, unchanged in zone ``raw``,
    replacing an earlier copy.

    Matches, roster and deliveries are laid out by season (rows and values unchanged), so a later
    load of one season reads only that season's files.
    """
    def store(table: schemas.RawTable) -> Callable[[], None]:
        path = zone_path(root, RAW, table.name)
        return lambda: write_table(read_raw(spark, source_dir, table.name, fmt), path, table.season_column, replace="table")

    run_together([store(t) for t in schemas.RAW_TABLES])
    stored = [(RAW, t.name, read_table(spark, zone_path(root, RAW, t.name), t.schema)) for t in schemas.RAW_TABLES]
    return _counts(spark, stored)


def landed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables stored by :func:`land_raw_tables`, in their fixed column order."""
    return {
        t.name: read_table(spark, zone_path(root, RAW, t.name), t.schema, partition_by=t.season_column)
        for t in schemas.RAW_TABLES
    }


def _processed(
    spark: SparkSession, root: str, table: schemas.RawTable, season: int | None, stored_as: str = "parquet"
) -> DataFrame:
    return read_table(
        spark,
        zone_path(root, PROCESSED, table.processed_name),
        table.schema,
        partition_by=table.season_column,
        season=season if table.season_column else None,
        fmt=stored_as,
    )


def processed_tables(
    spark: SparkSession, root: str, season: int | None = None, stored_as: str = "parquet"
) -> dict[str, DataFrame]:
    """The five processed tables by processed name; the partitioned ones limited to ``season``."""
    return {t.processed_name: _processed(spark, root, t, season, stored_as) for t in schemas.RAW_TABLES}


def store_processed(
    spark: SparkSession,
    root: str,
    raw: dict[str, DataFrame],
    seasons: list[int],
    dimensions: bool = True,
    stored_as: str = "parquet",
) -> None:
    """Clean the raw tables and store the processed ones, with ``seasons`` replaced in one pass per table."""
    cleaned = {
        "teams": raw["team"],
        "players": cleaning.clean_players(raw["player"]),
        "matches": cleaning.clean_matches_all_seasons(raw["match_details"]),
        "player_matches": cleaning.clean_player_matches_all_seasons(raw["player_match"]),
        "deliveries": cleaning.clean_deliveries_all_seasons(raw["ball_by_ball"]),
    }

    def store(table: schemas.RawTable) -> Callable[[], None]:
        path = zone_path(root, PROCESSED, table.processed_name)
        chosen = seasons if table.season_column else None
        return lambda: write_table(cleaned[table.processed_name], path, table.season_column, seasons=chosen, fmt=stored_as)

    run_together([store(t) for t in schemas.RAW_TABLES if dimensions or t.season_column])


def process_season(
    spark: SparkSession,
    source_dir: str,
    root: str,
    season: int,
    fmt: str = "parquet",
    raw_tables: dict[str, DataFrame] | None = None,
    dimensions: bool = True,
    stored_as: str = "parquet",
) -> DataFrame:
    """Load one season: clean the raw files and store the five processed tables.

    Teams and players are replaced whole; matches, roster and deliveries are partitioned by season
    and only season ``season`` is replaced. A season with no matches is refused before anything is
    written. ``raw_tables`` (for example the landed tables) replaces reading ``source_dir``;
    ``dimensions=False`` leaves teams and players as stored, for loads that share one refresh of
    them. A ``stored_as`` format in which one season cannot be replaced safely is refused as well.
    """
    season = cleaning.check_season(season)
    check_season_format(stored_as)
    raw = raw_tables or {t.name: read_raw(spark, source_dir, t.name, fmt) for t in schemas.RAW_TABLES}
    if raw["match_details"].where(F.col("season_year") == season).isEmpty():
        raise ValueError(f"season {season} has no matches; nothing was written")

    store_processed(spark, root, raw, [season], dimensions, stored_as)
    stored = processed_tables(spark, root, season, stored_as)
    return _counts(spark, [(PROCESSED, name, df) for name, df in stored.items()])


def stored_report(
    spark: SparkSession, root: str, table_name: str, season: int, stored_as: str = "parquet"
) -> DataFrame:
    """The stored report ``table_name`` of one season."""
    report = next(r for r in REPORTS if r.table_name == table_name)
    path = zone_path(root, PRESENTATION, table_name)
    return read_table(spark, path, report.schema, "season_year", season, stored_as)


def store_reports(spark: SparkSession, root: str, seasons: list[int], stored_as: str = "parquet") -> None:
    """Compute the five reports from the stored processed tables and replace those of ``seasons``, each
    report in one pass."""
    tables = processed_tables(spark, root, stored_as=stored_as)
    for table in schemas.RAW_TABLES:
        if table.season_column:
            tables[table.processed_name] = tables[table.processed_name].where(F.col(table.season_column).isin(seasons))

    def store(report: Report) -> Callable[[], None]:
        path = zone_path(root, PRESENTATION, report.table_name)
        return lambda: write_table(report.compute(tables), path, "season_year", seasons=seasons, fmt=stored_as)

    run_together([store(r) for r in REPORTS])


def publish_reports(spark: SparkSession, root: str, season: int, stored_as: str = "parquet") -> DataFrame:
    """Compute the five season reports from the stored processed tables of ``season`` and store
    each as ``report1`` to ``report5``, partitioned by season, replacing only that season."""
    season = cleaning.check_season(season)
    store_reports(spark, root, [season], stored_as)
    stored = [(r.table_name, stored_report(spark, root, r.table_name, season, stored_as)) for r in REPORTS]
    return _counts(spark, [(PRESENTATION, name, df) for name, df in stored])


def refresh_season(
    spark: SparkSession,
    source_dir: str,
    root: str,
    season: int,
    fmt: str = "parquet",
    raw_tables: dict[str, DataFrame] | None = None,
    dimensions: bool = True,
    stored_as: str = "parquet",
) -> DataFrame:
    """Load a season, then publish its reports only if the load succeeded.

    If the load raises, nothing is published and the stored reports stay as they were. Returns the
    rows of the load followed by the rows of the publication.
    """
    loaded = process_season(spark, source_dir, root, season, fmt, raw_tables, dimensions, stored_as)
    published = publish_reports(spark, root, season, stored_as)
    return spark.createDataFrame(loaded.collect() + published.collect(), COUNT_SCHEMA)


def _finished_path(root: str) -> str:
    return f"{root.rstrip('/')}/_finished_seasons"


FINISHED_SCHEMA = T.StructType(
    [T.StructField("season_year", T.IntegerType(), False), T.StructField("finished", T.BooleanType(), False)]
)


def mark_finished(spark: SparkSession, root: str, *seasons: int) -> None:
    """Record that ``seasons`` are finished, in one marker partition per season."""
    marker = spark.createDataFrame([(season, True) for season in seasons], FINISHED_SCHEMA)
    write_table(marker, _finished_path(root), "season_year", seasons=seasons)


def finished_seasons(spark: SparkSession, root: str) -> set[int]:
    """Seasons a backfill has completed under ``root`` (none before the first finishes)."""
    try:
        rows = read_table(spark, _finished_path(root), FINISHED_SCHEMA).select("season_year").distinct().collect()
    except AnalysisException:
        return set()
    return {r.season_year for r in rows}


def seasons_of(matches: DataFrame) -> list[int]:
    """The seasons of a match list."""
    rows = matches.where(F.col("season_year").isNotNull()).select("season_year").distinct().collect()
    return sorted(r.season_year for r in rows)


def backfill_seasons(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Refresh every season of the raw match list, recording each finished season so that a rerun
    after a stop skips them and completes the rest.

    All remaining seasons are loaded together: each raw file is read once, and each processed table and
    report is computed once, however many seasons there are. Readers see a season's old partition until
    the table's new ones are complete.

    Returns one row per season and stored table, read back after the run: ``season_year``, zone,
    table_name and that season's rows (for teams and players, the whole table).
    """
    raw = {t.name: read_raw(spark, source_dir, t.name, fmt) for t in schemas.RAW_TABLES}
    seasons = seasons_of(raw["match_details"])
    done = finished_seasons(spark, root)
    remaining = [s for s in seasons if s not in done]
    if remaining:
        store_processed(spark, root, raw, remaining)
        store_reports(spark, root, remaining)
        mark_finished(spark, root, *remaining)
    return stored_counts_by_season(spark, root, seasons)


def stored_counts_by_season(spark: SparkSession, root: str, seasons: list[int]) -> DataFrame:
    """Rows per season of every processed table and report under ``root``; whole-table counts for
    teams and players, repeated for each season."""
    season_list = spark.createDataFrame([(s,) for s in seasons], "season_year int")
    parts = []
    for table in schemas.RAW_TABLES:
        df = _processed(spark, root, table, None)
        if table.season_column:
            counted = df.groupBy(F.col(table.season_column).alias("season_year")).agg(
                F.count(F.lit(1)).alias("row_count")
            )
            counted = season_list.join(counted, "season_year", "left")
        else:
            whole = df.count()
            counted = season_list.withColumn("row_count", F.lit(whole).cast("long"))
        parts.append(counted.select("season_year", F.lit(PROCESSED).alias("zone"), F.lit(table.processed_name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count")))
    for report in REPORTS:
        df = read_table(spark, zone_path(root, PRESENTATION, report.table_name), report.schema)
        counted = season_list.join(
            df.groupBy("season_year").agg(F.count(F.lit(1)).alias("row_count")), "season_year", "left"
        )
        parts.append(counted.select("season_year", F.lit(PRESENTATION).alias("zone"), F.lit(report.table_name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
