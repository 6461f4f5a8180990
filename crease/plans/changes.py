"""Refresh only the seasons whose raw rows have changed since they were last loaded.

With each load a fingerprint of the season's raw rows is stored: a sum over the digests of whole rows, so
it tells added, corrected, removed and repeated rows, whatever their order. It is taken back before a
season's tables are touched, so a refresh that stops half-way is repeated by the next run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import row_digest
from crease.plans import jobs
from crease.sources import schemas
from crease.sources.raw import read_raw_tables
from crease.sources.schemas import schema_of
from crease.sources.tables import read_table, write_table

LOADED_SCHEMA = schema_of("season_year int, fingerprint string")
UNFINISHED = "unfinished"


def fingerprints(df: DataFrame, season_column: str | None = None) -> dict[int | None, str]:
    """A fingerprint of the rows of each season, or of the whole table under ``None``."""
    season = F.col(season_column) if season_column else F.lit(None).cast("int")
    rows = df.select(season.alias("season"), row_digest([df[c] for c in df.columns]).alias("d"))
    sums = [F.sum(F.col(f"d.h{k}").cast("decimal(38,0)")).cast("string").alias(f"sum{k}") for k in (1, 2)]
    found = rows.groupBy("season").agg(F.count(F.lit(1)).alias("n"), *sums).collect()
    return {r["season"]: f"{r['n']}:{r['sum1']}:{r['sum2']}" for r in found}


def season_fingerprints(raw: dict[str, DataFrame]) -> dict[int, str]:
    """A fingerprint of everything that each season of the match list is loaded from."""
    players = fingerprints(raw["player"]).get(None, "")
    parts = [fingerprints(raw[t.name], t.season_column) for t in schemas.RAW_TABLES if t.season_column]
    return {s: " ".join([players, *(part.get(s, "") for part in parts)]) for s in jobs.seasons_of(raw["match_details"])}


def _loaded_path(root: str) -> str:
    return f"{root.rstrip('/')}/_loaded_seasons"


def loaded_fingerprints(spark: SparkSession, root: str) -> dict[int, str]:
    """The fingerprints stored with the last load of each season."""
    try:
        return {r["season_year"]: r["fingerprint"] for r in read_table(spark, _loaded_path(root), LOADED_SCHEMA).collect()}
    except AnalysisException:
        return {}


def _record(spark: SparkSession, root: str, found: dict[int, str], seasons: list[int]) -> None:
    rows = [(season, found[season]) for season in seasons if season in found]
    write_table(spark.createDataFrame(rows, LOADED_SCHEMA).coalesce(1), _loaded_path(root), "season_year", seasons=seasons)


def refresh_changed_seasons(
    spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet", raw_tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Load and report the seasons whose raw rows differ from those last loaded into ``root`` by this job.

    A changed player list changes every season; a changed team list is stored without touching any. A
    season that has left the match list loses its stored rows. Returns one row per season of the match
    list: whether it was ``refreshed``, and its stored ``match_rows``, ``roster_rows`` and ``delivery_rows``.
    """
    raw = raw_tables or read_raw_tables(spark, source_dir, fmt)
    wanted, loaded = season_fingerprints(raw), loaded_fingerprints(spark, root)
    changed = [season for season, found in wanted.items() if loaded.get(season) != found]
    gone = sorted(set(loaded) - set(wanted))
    if changed or gone:
        touched = changed + gone
        _record(spark, root, dict.fromkeys(touched, UNFINISHED), touched)
        kept = {t.name: raw[t.name].where(F.col(t.season_column).isin(changed)) if t.season_column else raw[t.name] for t in schemas.RAW_TABLES}
        jobs.store_processed(spark, root, kept, touched)
        jobs.store_reports(spark, root, touched)
        _record(spark, root, wanted, touched)
    elif wanted:
        teams = jobs.zone_path(root, jobs.PROCESSED, schemas.RAW_BY_NAME["team"].processed_name)
        if fingerprints(read_table(spark, teams, raw["team"].schema)) != fingerprints(raw["team"]):
            write_table(raw["team"], teams)

    result = spark.createDataFrame([(season, season in changed) for season in wanted], "season_year int, refreshed boolean")
    if wanted:
        stored = jobs.processed_tables(spark, root)
        for table_name, season_column, name in (
            ("matches", "season_year", "match_rows"), ("player_matches", "season_year", "roster_rows"), ("deliveries", "season", "delivery_rows")
        ):
            rows = stored[table_name].groupBy(F.col(season_column).alias("season_year")).agg(F.count(F.lit(1)).alias(name))
            result = result.join(rows, "season_year", "left").fillna(0, [name])
        return result
    return result.withColumns({name: F.lit(0).cast("long") for name in ("match_rows", "roster_rows", "delivery_rows")})
