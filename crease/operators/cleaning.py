"""Cleaning of the raw tables into processed tables.

Each function keeps every input column in its order, keeps repeated rows, and changes only the
columns it names. All fixes are one projection over the (season-filtered) scan, so a load is a
single map-only stage per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import month_first_to_date, month_first_to_day_first, strip_replacement_char


def check_season(season: int) -> int:
    """Seasons are whole years; reject anything else before it reaches a filter or a path."""
    if isinstance(season, bool) or not isinstance(season, int):
        raise TypeError(f"season must be an int year, got {season!r}")
    if not 1000 <= season <= 9999:
        raise ValueError(f"season must be a four-digit year, got {season}")
    return season


def _date_fix(column: str, dates: str):
    """The rewritten date column: ``dd-MM-yyyy`` text (``dates="text"``, the stored format) or a
    ``DateType`` value (``dates="date"``, which sorts by time)."""
    if dates == "text":
        return month_first_to_day_first(column)
    if dates == "date":
        return month_first_to_date(column)
    raise ValueError("dates must be 'text' or 'date'")


def _player_fixes(df: DataFrame, dates: str = "text") -> DataFrame:
    return df.withColumns(
        {
            "dob": _date_fix("dob", dates),
            "batting_hand": strip_replacement_char("batting_hand"),
            "bowling_skill": strip_replacement_char("bowling_skill"),
        }
    )


def clean_players(players: DataFrame, dates: str = "text") -> DataFrame:
    """Birth dates to ``dd-MM-yyyy`` text; U+FFFD removed from batting and bowling styles."""
    return _player_fixes(players, dates)


def clean_matches(matches: DataFrame, season: int, dates: str = "text") -> DataFrame:
    """One season of matches, with ``match_date`` as ``dd-MM-yyyy`` text."""
    season = check_season(season)
    return matches.where(F.col("season_year") == season).withColumn("match_date", _date_fix("match_date", dates))


def clean_matches_all_seasons(matches: DataFrame) -> DataFrame:
    """Matches of every season, with ``match_date`` as ``dd-MM-yyyy`` text."""
    return matches.withColumn("match_date", month_first_to_day_first("match_date"))


def valid_roster(roster: DataFrame) -> DataFrame:
    """Roster rows with a real key: the ``-1`` placeholder rows and NULL keys are dropped."""
    return roster.where(F.col("player_match_sk") != -1)


def clean_player_matches(roster: DataFrame, season: int, dates: str = "text") -> DataFrame:
    """One season of the roster without placeholder rows, with the player fixes applied."""
    season = check_season(season)
    return clean_player_matches_all_seasons(roster.where(F.col("season_year") == season), dates)


def clean_player_matches_all_seasons(roster: DataFrame, dates: str = "text") -> DataFrame:
    """The roster of every season without placeholder rows, with the player fixes applied."""
    return _player_fixes(valid_roster(roster), dates)


def clean_deliveries(deliveries: DataFrame, season: int, dates: str = "text") -> DataFrame:
    """One season of deliveries with ``match_date`` as ``dd-MM-yyyy`` text.

    ``matchdatesk`` is already ``yyyyMMdd`` and is kept as it is.
    """
    season = check_season(season)
    return clean_deliveries_all_seasons(deliveries.where(F.col("season") == season), dates)


def clean_deliveries_all_seasons(deliveries: DataFrame, dates: str = "text") -> DataFrame:
    """Deliveries of every season with ``match_date`` as ``dd-MM-yyyy`` text."""
    return deliveries.withColumn("match_date", _date_fix("match_date", dates))
