"""Storing jobs that look after data quality: stored profiles, quarantine of unreadable dates,
and merging late match rows into the stored matches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import is_bad_month_first_date
from crease.operators import cleaning
from crease.operators.profiling import profile_tables
from crease.plans.jobs import PROCESSED, zone_path
from crease.sources import schemas
from crease.sources.raw import read_raw, read_raw_tables, read_raw_texts
from crease.sources.tables import read_table, write_table

# The date columns the loads rewrite, with the column that identifies each row of their table.
DATE_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("player", "dob", "player_id"),
    ("player_match", "dob", "player_match_sk"),
    ("match_details", "match_date", "match_id"),
)


def profile_raw_tables(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Profile every column of the five raw tables and store the profiles as one table keyed by
    ``table_name``; returns the stored table."""
    path = zone_path(root, "profiles", "raw_tables")
    write_table(profile_tables(read_raw_tables(spark, source_dir, fmt)), path)
    return spark.read.parquet(path)


def profile_csv_files(spark: SparkSession, source_dir: str, root: str, multi_line: bool = True) -> DataFrame:
    """Profile the five raw CSV files as text and store the profiles as one table; returns it.

    No schema applies, so values that a typed load would turn into NULL still show. An empty field
    counts as missing. ``multi_line`` allows line breaks inside fields; each file is then read by one
    task, so turn it off for large files without any.
    """
    path = zone_path(root, "profiles", "csv_files")
    write_table(profile_tables(read_raw_texts(spark, source_dir, multi_line)), path)
    return spark.read.parquet(path)


def quarantine_bad_dates(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Split each table with a date column into rows with readable dates (NULL counts as readable)
    and rows whose date text is present but not a valid month-first date, and store both.

    Good rows go to ``dated/<table>`` unchanged; bad rows go to ``quarantine/<table>`` unchanged,
    with the checked column named. Returns one row per distinct (table_name, column_name, row_id,
    raw_value) in quarantine, with ``bad_rows``, the rows holding it, read back from storage.
    """
    summaries = []
    for table_name, column, id_column in DATE_CHECKS:
        df = read_raw(spark, source_dir, table_name, fmt)
        flagged = df.withColumn("_bad", is_bad_month_first_date(column))
        good_path = zone_path(root, "dated", table_name)
        bad_path = zone_path(root, "quarantine", table_name)
        write_table(flagged.where(~F.col("_bad")).drop("_bad"), good_path)
        write_table(
            flagged.where(F.col("_bad")).drop("_bad").withColumn("_checked_column", F.lit(column)),
            bad_path,
        )
        stored = spark.read.parquet(bad_path)
        summaries.append(
            stored.groupBy(
                F.lit(table_name).alias("table_name"),
                F.col("_checked_column").alias("column_name"),
                F.col(id_column).cast("long").alias("row_id"),
                F.col(column).alias("raw_value"),
            ).agg(F.count(F.lit(1)).alias("bad_rows"))
        )
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result


MERGES_SCHEMA = "merge_id string, staging string, season_year int, state string"


def _merge_log(root: str) -> str:
    return f"{root.rstrip('/')}/_match_merges"


def _log_merge(spark: SparkSession, root: str, merge_id: str, staging: str, seasons: list[int], state: str) -> None:
    rows = [(merge_id, staging, season, state) for season in seasons]
    spark.createDataFrame(rows, MERGES_SCHEMA).coalesce(1).write.mode("append").parquet(_merge_log(root))


def _store_merged(spark: SparkSession, root: str, merge_id: str, staging: str, seasons: list[int]) -> None:
    table = schemas.MATCH
    path = zone_path(root, PROCESSED, table.processed_name)
    write_table(read_table(spark, staging, table.schema), path, table.season_column, seasons=seasons)
    _log_merge(spark, root, merge_id, staging, seasons, "stored")


def finish_merges(spark: SparkSession, root: str) -> None:
    """Store the staged seasons of every merge that stopped before it had stored them all."""
    spark.createDataFrame([], MERGES_SCHEMA).write.mode("append").parquet(_merge_log(root))
    log = spark.read.schema(MERGES_SCHEMA).parquet(_merge_log(root))
    stored = log.where("state = 'stored'").select("merge_id").distinct()
    started = log.where("state = 'staged'").join(stored, "merge_id", "left_anti")
    for row in started.groupBy("merge_id", "staging").agg(F.collect_set("season_year").alias("seasons")).collect():
        _store_merged(spark, root, row.merge_id, row.staging, sorted(row.seasons))


def upsert_matches(spark: SparkSession, root: str, arrived: DataFrame, staging_root: str) -> DataFrame:
    """Merge newly arrived raw match rows into the stored, season-partitioned matches by
    ``match_id``: an arrived match replaces the stored one (in whatever season it was), a new one is
    added, and every other stored match stays as it is.

    Only the seasons touched by arrived rows - their new season and any season they move from - are
    rewritten. The merged seasons are first written to ``staging_root`` (a folder in shared storage)
    and noted in a log beside the stored tables. If storing them then fails half-way, the next merge
    completes it from the staged copy first, so no match is lost. Merges into one ``root`` must not
    run at the same time. Returns the stored matches of the touched seasons, read back.
    """
    finish_merges(spark, root)
    table = schemas.MATCH
    path = zone_path(root, PROCESSED, table.processed_name)
    stored = read_table(spark, path, table.schema, table.season_column)
    incoming = cleaning.clean_matches_all_seasons(arrived).dropDuplicates(["match_id"])

    moved_from = stored.join(incoming.select("match_id"), "match_id", "left_semi").select("season_year")
    touched = [r.season_year for r in incoming.select("season_year").union(moved_from).distinct().collect()]

    kept = stored.where(F.col("season_year").isin(touched)).join(incoming.select("match_id"), "match_id", "left_anti")
    merge_id = uuid.uuid4().hex
    staging = f"{staging_root.rstrip('/')}/matches-{merge_id}"
    write_table(kept.unionByName(incoming), staging, table.season_column, replace="table")
    if touched:
        _log_merge(spark, root, merge_id, staging, touched, "staged")
        _store_merged(spark, root, merge_id, staging, touched)
    return read_table(spark, path, table.schema).where(F.col("season_year").isin(touched))
