"""Every job, report and check of the library as a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw league tables as ``<name>.parquet`` (team, player,
match_details, player_match, ball_by_ball); each function reads what it needs from it and returns
a DataFrame. Season reports default to the 2008 season. Jobs that store tables write under a new
folder inside the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import cleaning, drift, integrity, league, match_stats, models, profiling, quality, relations, reports, sketches, strengths
from crease.plans import curation, jobs, maintenance, reconciliation, season_profiles
from crease.streaming import deliveries as streaming
from crease.session import work_dir
from crease.sources.raw import read_raw, read_raw_tables
from crease.sources.schemas import DELIVERY_KEY

DEFAULT_SEASON = 2008


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw(spark, source_dir, name)


# --- cleaning -------------------------------------------------------------------------------


def clean_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """The player list with birth dates as day-first text and U+FFFD removed from both styles."""
    return cleaning.clean_players(_raw(spark, source_dir, "player"))


def clean_matches(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """One season of matches with match dates as day-first text."""
    return cleaning.clean_matches(_raw(spark, source_dir, "match_details"), season)


def clean_player_matches(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """One season of the roster without placeholder rows, with the player fixes applied."""
    return cleaning.clean_player_matches(_raw(spark, source_dir, "player_match"), season)


def clean_deliveries(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """One season of deliveries with the match date as day-first text."""
    return cleaning.clean_deliveries(_raw(spark, source_dir, "ball_by_ball"), season)


# --- season reports -------------------------------------------------------------------------


def top_scoring_batsmen(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Season report 1: runs off the bat per batter name, highest first."""
    return reports.top_scoring_batsmen(
        _raw(spark, source_dir, "ball_by_ball"),
        _raw(spark, source_dir, "match_details"),
        _raw(spark, source_dir, "player_match"),
        _raw(spark, source_dir, "player"),
        season,
    )


def top_scoring_batsmen_all_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs off the bat per batter name and season, every season in one pass."""
    return reports.top_scoring_batsmen_all_seasons(
        _raw(spark, source_dir, "ball_by_ball"),
        _raw(spark, source_dir, "match_details"),
        _raw(spark, source_dir, "player_match"),
        _raw(spark, source_dir, "player"),
    )


def powerplay_bowler_economy(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Season report 2: runs per ball and wicket counts per bowler name in the first six overs."""
    return reports.powerplay_bowler_economy(
        _raw(spark, source_dir, "ball_by_ball"),
        _raw(spark, source_dir, "player_match"),
        _raw(spark, source_dir, "player"),
        season,
    )


def toss_impact(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Season report 3: whether the toss winner won, per match with a toss decision."""
    return reports.toss_impact(_raw(spark, source_dir, "match_details"), season)


def average_runs_in_wins(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Season report 4: mean runs per ball faced per batter name in matches the batter's team won."""
    return reports.average_runs_in_wins(
        _raw(spark, source_dir, "ball_by_ball"),
        _raw(spark, source_dir, "player_match"),
        _raw(spark, source_dir, "player"),
        _raw(spark, source_dir, "match_details"),
        season,
    )


def scores_by_venue(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Season report 5: mean and highest match score per venue."""
    return reports.scores_by_venue(
        _raw(spark, source_dir, "ball_by_ball"), _raw(spark, source_dir, "match_details"), season
    )


# --- data quality and profiling ---------------------------------------------------------------


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, source_dir)


def null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null-like values per roster column, in one row."""
    return quality.null_check(_raw(spark, source_dir, "player_match"))


def duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the deliveries hold repeated whole rows, with the counts behind the verdict."""
    return quality.duplicate_check(_raw(spark, source_dir, "ball_by_ball"))


def duplicate_check_on_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the deliveries repeat a delivery key (match, innings, over, ball)."""
    return quality.duplicate_check_on_key(_raw(spark, source_dir, "ball_by_ball"), list(DELIVERY_KEY))


def distinct_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct win types, NULL included."""
    return quality.distinct_column(_raw(spark, source_dir, "match_details"), "win_type")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 1,000 smallest distinct values of every match column."""
    return quality.distinct_values(_raw(spark, source_dir, "match_details"), cap=1000)


def top_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequent value of every match column, with its count and share."""
    return profiling.top_value(_raw(spark, source_dir, "match_details"))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per delivery column from a single scan."""
    return profiling.column_profile(_raw(spark, source_dir, "ball_by_ball"))


def value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent values of every player column."""
    return profiling.value_frequencies(_raw(spark, source_dir, "player"), k=10)


def table_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, width, NULL cells and repeated rows of each raw table."""
    return quality.table_overview(_raw_tables(spark, source_dir))


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null-like cells, repeated rows and the duplicate verdict of each raw table."""
    return quality.quality_audit(_raw_tables(spark, source_dir))


def replacement_char_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values starting with U+FFFD in the player list and the roster."""
    return quality.replacement_char_values(
        {"player": _raw(spark, source_dir, "player"), "player_match": _raw(spark, source_dir, "player_match")}
    )


def rows_by_team_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries per raw batting team, bowling team and season value."""
    return quality.value_counts_by_column(
        _raw(spark, source_dir, "ball_by_ball"), ["team_batting", "team_bowling", "season"]
    )


def matches_without_win_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose win type is missing."""
    return quality.rows_with_null(_raw(spark, source_dir, "match_details"), "win_type")


def dedup_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each distinct whole delivery row."""
    return quality.drop_repeated_rows(_raw(spark, source_dir, "ball_by_ball"))


def dedup_deliveries_on_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole delivery row per delivery key."""
    return quality.drop_repeated_keys(_raw(spark, source_dir, "ball_by_ball"), list(DELIVERY_KEY))


# --- match statistics -------------------------------------------------------------------------


def innings_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, wickets, deliveries and legal balls of every innings."""
    return match_stats.innings_totals(_raw(spark, source_dir, "ball_by_ball"))


def batting_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batting card per match innings and striker."""
    return match_stats.batting_scorecard(_raw(spark, source_dir, "ball_by_ball"))


def bowling_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bowling figures per match innings and bowler."""
    return match_stats.bowling_figures(_raw(spark, source_dir, "ball_by_ball"))


def phase_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs and run rate per season, batting team and phase of the innings."""
    return match_stats.phase_scoring(_raw(spark, source_dir, "ball_by_ball"))


def dismissal_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dismissals of each kind per season."""
    return match_stats.dismissal_types(_raw(spark, source_dir, "ball_by_ball"))


def extras_conceded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extras given away per season and bowling team, by kind."""
    return match_stats.extras_conceded(_raw(spark, source_dir, "ball_by_ball"))


def boundary_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fours and sixes per batter and season."""
    return match_stats.boundary_counts(_raw(spark, source_dir, "ball_by_ball"))


def batter_vs_bowler(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balls, runs and dismissals of every batter against every bowler."""
    return match_stats.batter_vs_bowler(_raw(spark, source_dir, "ball_by_ball"))


def batting_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batter's chance of batting on past a score."""
    return match_stats.batting_survival(_raw(spark, source_dir, "ball_by_ball"))


def career_batting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career batting record of every batter."""
    return match_stats.career_batting(_raw(spark, source_dir, "ball_by_ball"), _raw(spark, source_dir, "player"))


def wicketkeeper_dismissals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catches as keeper and stumpings per season and fielder."""
    return match_stats.wicketkeeper_dismissals(_raw(spark, source_dir, "ball_by_ball"))


def batting_partnerships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs and deliveries of every batting partnership."""
    return match_stats.batting_partnerships(_raw(spark, source_dir, "ball_by_ball"))


# --- league tables ----------------------------------------------------------------------------


def team_season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played, won, lost and no result per season and team."""
    return league.team_season_standings(_raw(spark, source_dir, "match_details"))


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head-to-head record of every pair of teams."""
    return league.head_to_head(_raw(spark, source_dir, "match_details"))


def toss_decision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the toss winner won, per season and toss decision."""
    return league.toss_decision_summary(_raw(spark, source_dir, "match_details"))


def player_of_match_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player-of-the-match awards per season and name."""
    return league.player_of_match_awards(_raw(spark, source_dir, "match_details"))


def captain_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches captained and won by each captain."""
    return league.captain_records(_raw(spark, source_dir, "player_match"))


# --- integrity checks -------------------------------------------------------------------------


def namesake_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player names held by two or more players."""
    return integrity.namesake_players(_raw(spark, source_dir, "player"))


def orphan_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries pointing to a missing match or to a batter or bowler missing from the roster."""
    return integrity.orphan_deliveries(
        _raw(spark, source_dir, "ball_by_ball"),
        _raw(spark, source_dir, "match_details"),
        _raw(spark, source_dir, "player_match"),
    )


def placeholder_roster_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder roster rows per season, and those shadowing a real row."""
    return integrity.placeholder_roster_rows(_raw(spark, source_dir, "player_match"))


def roster_player_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows whose copied player attributes differ from the player list."""
    return integrity.roster_player_mismatches(_raw(spark, source_dir, "player_match"), _raw(spark, source_dir, "player"))


def conflicting_delivery_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery keys found with different row contents."""
    return integrity.conflicting_delivery_keys(_raw(spark, source_dir, "ball_by_ball"))


def venue_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Venue spellings that differ only in case, spacing or punctuation."""
    return integrity.venue_name_variants(_raw(spark, source_dir, "match_details"))


def team_reference_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw team references in deliveries resolved to team ids."""
    return integrity.team_reference_mapping(_raw(spark, source_dir, "ball_by_ball"), _raw(spark, source_dir, "team"))


# --- storing jobs -----------------------------------------------------------------------------
# Each run stores under a new folder inside the session's shared checkpoint folder.


def land_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the five raw tables unchanged and returns their stored row counts."""
    return jobs.land_raw_tables(spark, source_dir, work_dir(spark, "land_raw_tables"))


def process_season(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Loads one season into the processed tables and returns their stored row counts."""
    return jobs.process_season(spark, source_dir, work_dir(spark, "process_season"), season)


def publish_reports(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Loads a season, publishes its five reports and returns their stored row counts."""
    root = work_dir(spark, "publish_reports")
    jobs.process_season(spark, source_dir, root, season)
    return jobs.publish_reports(spark, root, season)


def refresh_season(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Loads a season, then publishes its reports; returns both sets of stored row counts."""
    return jobs.refresh_season(spark, source_dir, work_dir(spark, "refresh_season"), season)


def backfill_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes every season and returns stored rows per season and table."""
    return jobs.backfill_seasons(spark, source_dir, work_dir(spark, "backfill_seasons"))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the batting report and explains, per season, the runs it loses or counts again."""
    return reconciliation.reconcile_batting_report(spark, source_dir, work_dir(spark, "report_reconciliation"))


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles every column of the five raw tables and returns the stored profile table."""
    return maintenance.profile_raw_tables(spark, source_dir, work_dir(spark, "profile_raw_tables"))


def quarantine_bad_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Splits off rows with unreadable dates and returns what was quarantined."""
    return maintenance.quarantine_bad_dates(spark, source_dir, work_dir(spark, "quarantine_bad_dates"))


# --- estimates --------------------------------------------------------------------------------


def approx_distinct_batters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct batters per season."""
    return sketches.approx_distinct_per_group(
        _raw(spark, source_dir, "ball_by_ball"), "season", "striker", "estimated_batters"
    )


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every delivery column, from one pass."""
    return sketches.approx_column_cardinality(_raw(spark, source_dir, "ball_by_ball"))


def approx_heavy_strikers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batters facing at least 1% of all deliveries, with their share."""
    return sketches.heavy_keys(_raw(spark, source_dir, "ball_by_ball"), "striker", min_share=0.01)


def approx_match_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of match totals per venue."""
    deliveries = _raw(spark, source_dir, "ball_by_ball")
    totals = deliveries.groupBy("match_id").agg(F.sum(match_stats.total_runs()).alias("total"))
    matches = league.distinct_matches(_raw(spark, source_dir, "match_details")).select("match_id", "venue_name")
    per_match = totals.join(matches, "match_id")
    return sketches.quantiles_per_group(
        per_match, "venue_name", "total", {"median_total": 0.5, "p90_total": 0.9}
    )


# --- streams ----------------------------------------------------------------------------------
# Each run reads the delivery files of ``source_dir`` as a stream until all present are consumed,
# with its checkpoint and output in a new folder inside the session's shared checkpoint folder.


def stream_ingest_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the deliveries into a table without repeats and returns the table."""
    root = work_dir(spark, "stream_ingest_deliveries")
    stream = streaming.read_delivery_stream(spark, source_dir)
    streaming.ingest_deliveries(stream, f"{root}/deliveries", f"{root}/_checkpoint")
    return streaming.read_ingested(spark, f"{root}/deliveries")


def stream_innings_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the deliveries and returns the running innings totals."""
    root = work_dir(spark, "stream_innings_totals")
    stream = streaming.read_delivery_stream(spark, source_dir)
    streaming.run_partial_aggregates(stream, streaming.innings_totals_batch, f"{root}/partials", f"{root}/_checkpoint")
    return streaming.innings_totals_current(spark, f"{root}/partials")


def stream_chase_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the deliveries and returns what every chase still needs and has left."""
    root = work_dir(spark, "stream_chase_state")
    stream = streaming.read_delivery_stream(spark, source_dir)
    streaming.run_chases(stream, f"{root}/partials", f"{root}/_checkpoint")
    return streaming.chases_current(spark, f"{root}/partials")


def stream_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the deliveries and returns the running runs per batter and season."""
    root = work_dir(spark, "stream_top_scorers")
    reduce_batch = streaming.top_scorers_batch(
        _raw(spark, source_dir, "match_details"), _raw(spark, source_dir, "player_match"), _raw(spark, source_dir, "player")
    )
    stream = streaming.read_delivery_stream(spark, source_dir)
    streaming.run_partial_aggregates(stream, reduce_batch, f"{root}/partials", f"{root}/_checkpoint")
    return streaming.top_scorers_current(spark, f"{root}/partials")


def stream_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the deliveries and returns the running null-like counts per column."""
    root = work_dir(spark, "stream_null_counts")
    stream = streaming.read_delivery_stream(spark, source_dir)
    streaming.run_partial_aggregates(stream, streaming.null_counts_batch, f"{root}/partials", f"{root}/_checkpoint")
    return streaming.null_counts_current(spark, f"{root}/partials")


def match_result_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded results next to the results the innings totals imply."""
    return integrity.match_result_consistency(
        _raw(spark, source_dir, "ball_by_ball"), _raw(spark, source_dir, "match_details"), _raw(spark, source_dir, "team")
    )


# --- models -----------------------------------------------------------------------------------


def match_winner_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits a match-winner model on earlier seasons and scores the two latest."""
    return models.match_winner_model(_raw(spark, source_dir, "match_details"))


def wicket_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits a wicket model on earlier seasons and scores the two latest, per phase."""
    return models.wicket_probability_model(_raw(spark, source_dir, "ball_by_ball"))


def innings_total_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final totals forecast from the powerplay, each season by the seasons before it."""
    return models.innings_total_forecast(_raw(spark, source_dir, "ball_by_ball"))


def chase_win_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that a chase is won after each of its overs, each season by the seasons before it."""
    return models.chase_win_probability(_raw(spark, source_dir, "ball_by_ball"))


def player_strengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs per delivery of batters and bowlers, adjusted for the opponents they met."""
    return strengths.player_strengths(_raw(spark, source_dir, "ball_by_ball"))


def season_points_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points and net run rate per season and team."""
    return league.season_points_table(
        _raw(spark, source_dir, "ball_by_ball"), _raw(spark, source_dir, "match_details"), _raw(spark, source_dir, "team")
    )


# --- curation and drift -------------------------------------------------------------------------


def curate_league_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores curated players, matches, rosters and deliveries; returns the stored deliveries."""
    return curation.curate_league_tables(spark, source_dir, work_dir(spark, "curate_league_tables"))


def season_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far every column of the match list, roster and deliveries moved between seasons."""
    parts = [
        drift.season_drift(_raw(spark, source_dir, name), season).select(F.lit(name).alias("table_name"), "*")
        for name, season in (("match_details", "season_year"), ("player_match", "season_year"), ("ball_by_ball", "season"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def merged_column_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a profile of every delivery column per season and returns all seasons' merged."""
    deliveries, path = _raw(spark, source_dir, "ball_by_ball"), work_dir(spark, "merged_column_profiles")
    seasons = [r["season"] for r in deliveries.where("season IS NOT NULL").select("season").distinct().collect()]
    season_profiles.store_profiles(deliveries, path, "season", seasons)
    return season_profiles.merged_profile(spark, path)


# --- relations between columns --------------------------------------------------------------------


def reference_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw tables that refer to an identifying column of another."""
    return relations.find_references(read_raw_tables(spark, source_dir))


def functional_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The minimal sets of columns of the match list that determine another column."""
    return relations.functional_dependencies(_raw(spark, source_dir, "match_details"))


def column_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly every two columns of the roster depend on each other."""
    return relations.column_associations(_raw(spark, source_dir, "player_match"))
