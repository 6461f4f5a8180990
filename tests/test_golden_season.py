"""The five reports on a small season worked out by hand (made-up teams, players and matches)."""

from __future__ import annotations

import pytest

from crease.operators import reports
from crease.sources.schemas import BALL_BY_BALL_SCHEMA, MATCH_SCHEMA, PLAYER_MATCH_SCHEMA, PLAYER_SCHEMA


def _rows(schema, records):
    names = [f.name for f in schema.fields]
    out = []
    for rec in records:
        row = dict.fromkeys(names)
        row.update(rec)
        out.append(tuple(row[n] for n in names))
    return out


@pytest.fixture(scope="module")
def season(spark):
    players = [
        dict(player_sk=0, player_id=1, player_name="Asha", dob="4/8/1985"),
        dict(player_sk=1, player_id=2, player_name="Ben", dob="12/25/1990"),
        dict(player_sk=2, player_id=3, player_name="Cy", dob="31/12/1988"),
        dict(player_sk=3, player_id=4, player_name="Asha", dob="1/2/1992"),
    ]
    matches = [
        dict(match_sk=1, match_id=101, season_year=2008, venue_name="Oval", toss_winner="Reds", match_winner="Reds", toss_name="bat"),
        dict(match_sk=2, match_id=102, season_year=2008, venue_name="Oval", toss_winner="Reds", match_winner="Blues", toss_name="field"),
        dict(match_sk=3, match_id=103, season_year=2008, venue_name="Park", toss_winner="Blues", toss_name="bat"),
        dict(match_sk=4, match_id=104, season_year=2008, venue_name="Park"),
        dict(match_sk=5, match_id=201, season_year=2009, venue_name="Oval", toss_winner="Blues", match_winner="Blues", toss_name="field"),
    ]
    for m in matches:
        m.update(team1="Reds", team2="Blues")
    roster = [
        dict(player_match_sk=m * 10 + p, match_id=m, player_id=p, season_year=2009 if m == 201 else 2008,
             player_team="Reds" if p % 2 else "Blues")
        for m in (101, 102, 103, 201)
        for p in (1, 2, 3, 4)
    ]
    # The placeholder repeats match 101, player 1; counting it would double Asha's runs there.
    roster.append(dict(player_match_sk=-1, match_id=101, player_id=1, season_year=2008, player_team="Reds"))
    deliveries = [
        dict(match_id=101, over_id=1, striker=1, bowler=2, runs_scored=4, bowler_wicket=False, season=2008),
        dict(match_id=101, over_id=6, striker=1, bowler=2, runs_scored=0, bowler_wicket=True, season=2008),
        dict(match_id=101, over_id=7, striker=3, bowler=2, runs_scored=6, bowler_wicket=False, season=2008),
        dict(match_id=101, over_id=1, striker=2, bowler=3, runs_scored=1, bowler_wicket=None, season=2008),
        dict(match_id=102, over_id=2, striker=4, bowler=3, runs_scored=2, bowler_wicket=False, season=2008),
        dict(match_id=102, over_id=2, striker=2, bowler=3, runs_scored=None, bowler_wicket=False, season=2008),
        dict(match_id=102, over_id=3, striker=1, bowler=4, runs_scored=3, bowler_wicket=True, season=2008),
        dict(match_id=103, over_id=1, striker=9, bowler=2, runs_scored=5, bowler_wicket=False, season=2008),
        dict(match_id=201, over_id=1, striker=1, bowler=2, runs_scored=6, bowler_wicket=False, season=2009),
    ]
    for i, d in enumerate(deliveries):
        d.update(innings_no=1, ball_id=i + 1)
    return {
        "players": spark.createDataFrame(_rows(PLAYER_SCHEMA, players), PLAYER_SCHEMA),
        "matches": spark.createDataFrame(_rows(MATCH_SCHEMA, matches), MATCH_SCHEMA),
        "roster": spark.createDataFrame(_rows(PLAYER_MATCH_SCHEMA, roster), PLAYER_MATCH_SCHEMA),
        "deliveries": spark.createDataFrame(_rows(BALL_BY_BALL_SCHEMA, deliveries), BALL_BY_BALL_SCHEMA),
    }


def test_top_scoring_batsmen(season):
    rows = reports.top_scoring_batsmen(season["deliveries"], season["matches"], season["roster"], season["players"], 2008)
    assert [(r.player_name, r.total_runs, r.season_year) for r in rows.collect()] == [
        ("Asha", 9, 2008), ("Cy", 6, 2008), ("Ben", 1, 2008)
    ]


def test_powerplay_bowler_economy(season):
    rows = reports.powerplay_bowler_economy(season["deliveries"], season["roster"], season["players"], 2008)
    assert [(r.player_name, r.avg_runs_per_ball, r.total_wickets, r.wickets_taken) for r in rows.collect()] == [
        ("Cy", 1.5, 2, 0), ("Ben", 3.0, 3, 1), ("Asha", 3.0, 1, 1)
    ]


def test_toss_impact(season):
    rows = reports.toss_impact(season["matches"], 2008)
    assert [(r.match_id, r.match_outcome) for r in rows.collect()] == [(101, "Won"), (102, "Lost"), (103, "Lost")]


def test_average_runs_in_wins(season):
    rows = reports.average_runs_in_wins(season["deliveries"], season["roster"], season["players"], season["matches"], 2008)
    assert [(r.player_name, r.avg_runs_in_wins, r.innings_played, r.matches_batted) for r in rows.collect()] == [
        ("Ben", None, 1, 1), ("Asha", 2.0, 3, 2), ("Cy", 6.0, 1, 1)
    ]


def test_scores_by_venue(season):
    rows = reports.scores_by_venue(season["deliveries"], season["matches"], 2008)
    assert [(r.venue_name, r.average_score, r.highest_score) for r in rows.collect()] == [("Oval", 8.0, 11), ("Park", 5.0, 5)]
