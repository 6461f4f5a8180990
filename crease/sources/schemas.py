"""Fixed schemas of the five raw league files.

Column names and order follow the league's export, misspellings included
(``obstructingfeild``, ``manofmach``, ``opposit_*``). Raw files are bound to
these schemas by position, never by header name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "decimal(10,0)": T.DecimalType(10, 0),
}


def schema_of(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in re.split(r",(?![^()]*\))", spec):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TEAM_SCHEMA = schema_of("team_sk bigint, team_id bigint, team_name string")

PLAYER_SCHEMA = schema_of(
    "player_sk bigint, player_id bigint, player_name string, dob string, "
    "batting_hand string, bowling_skill string, country_name string"
)

MATCH_SCHEMA = schema_of(
    "match_sk bigint, match_id bigint, team1 string, team2 string, match_date string, "
    "season_year int, venue_name string, city_name string, country_name string, "
    "toss_winner string, match_winner string, toss_name string, win_type string, "
    "outcome_type string, manofmach string, win_margin int, country_id int"
)

PLAYER_MATCH_SCHEMA = schema_of(
    "player_match_sk bigint, playermatch_key decimal(10,0), match_id bigint, player_id bigint, "
    "player_name string, dob string, batting_hand string, bowling_skill string, "
    "country_name string, role_desc string, player_team string, opposit_team string, "
    "season_year int, is_manofthematch boolean, age_as_on_match int, "
    "isplayers_team_won boolean, batting_status string, bowling_status string, "
    "player_captain string, opposit_captain string, player_keeper string, opposit_keeper string"
)

BALL_BY_BALL_SCHEMA = schema_of(
    "match_id bigint, over_id int, ball_id int, innings_no int, team_batting string, "
    "team_bowling string, striker_batting_position int, extra_type string, runs_scored int, "
    "extra_runs int, wides int, legbyes int, byes int, noballs int, penalty int, "
    "bowler_extras int, out_type string, caught boolean, bowled boolean, run_out boolean, "
    "lbw boolean, retired_hurt boolean, stumped boolean, caught_and_bowled boolean, "
    "hit_wicket boolean, obstructingfeild boolean, bowler_wicket boolean, match_date string, "
    "season int, striker bigint, non_striker bigint, bowler bigint, player_out bigint, "
    "fielders bigint, striker_match_sk bigint, strikersk bigint, nonstriker_match_sk bigint, "
    "nonstriker_sk bigint, fielder_match_sk bigint, fielder_sk bigint, bowler_match_sk bigint, "
    "bowler_sk bigint, playerout_match_sk bigint, battingteam_sk bigint, bowlingteam_sk bigint, "
    "keeper_catch boolean, player_out_sk bigint, matchdatesk string"
)

# Key of one delivery in the source export.
DELIVERY_KEY = ("match_id", "innings_no", "over_id", "ball_id")


@dataclass(frozen=True)
class RawTable:
    """A raw league table: its schema, where it lands and how it is laid out once processed."""

    name: str
    schema: T.StructType
    processed_name: str
    season_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TEAM = RawTable("team", TEAM_SCHEMA, "teams")
PLAYER = RawTable("player", PLAYER_SCHEMA, "players")
MATCH = RawTable("match_details", MATCH_SCHEMA, "matches", "season_year")
PLAYER_MATCH = RawTable("player_match", PLAYER_MATCH_SCHEMA, "player_matches", "season_year")
BALL_BY_BALL = RawTable("ball_by_ball", BALL_BY_BALL_SCHEMA, "deliveries", "season")

RAW_TABLES: tuple[RawTable, ...] = (TEAM, PLAYER, MATCH, PLAYER_MATCH, BALL_BY_BALL)
RAW_BY_NAME = {t.name: t for t in RAW_TABLES}
