"""Models: held-out accuracy on inputs with a known rule, and sane output on the test tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crease import queries
from crease.operators import models
from crease.reference_sql import sql_text
from crease.sources.schemas import BALL_BY_BALL_SCHEMA, MATCH_SCHEMA
from tests.oracle import assert_same_result


def test_match_winner_model_learns_a_clear_rule(spark):
    # Made-up fixtures for the test: "Reds" and "Blues" win every match they play as team1.
    rng = random.Random(7)
    teams = ["Reds", "Blues", "Greens", "Golds"]
    rows = []
    for match_id in range(600):
        team1, team2 = rng.sample(teams, 2)
        winner = team1 if team1 in ("Reds", "Blues") else team2
        row = {f.name: None for f in MATCH_SCHEMA.fields}
        row.update(match_id=match_id, match_sk=match_id, season_year=2008 + match_id % 5, team1=team1, team2=team2,
                   venue_name=f"Ground {match_id % 3}", toss_winner=rng.choice([team1, team2]),
                   toss_name=rng.choice(["bat", "field"]), match_winner=winner)
        rows.append(row)
    result = models.match_winner_model(spark.createDataFrame(rows, MATCH_SCHEMA)).collect()
    assert sorted(r.season_year for r in result) == [2011, 2012]
    for r in result:
        assert r.matches > 50 and r.accuracy >= 0.95 and r.log_loss < 0.3


def test_wicket_model_learns_death_overs(spark):
    # Made-up deliveries for the test: a batter is out on every ball of the last two overs only.
    rows = []
    for match_id in range(60):
        for over in range(1, 21):
            for ball in range(1, 7):
                row = {f.name: None for f in BALL_BY_BALL_SCHEMA.fields}
                row.update(match_id=match_id, innings_no=1, over_id=over, ball_id=ball, season=2008 + match_id % 4,
                           runs_scored=1, extra_runs=0, player_out=99 if over >= 19 else None)
                rows.append(row)
    result = models.wicket_probability_model(spark.createDataFrame(rows, BALL_BY_BALL_SCHEMA)).collect()
    by_phase = {(r.season, r.phase): r for r in result}
    for season in (2010, 2011):
        assert by_phase[(season, "powerplay")].predicted_wicket_rate < 0.1
        assert by_phase[(season, "middle")].predicted_wicket_rate < 0.1
        death = by_phase[(season, "death")]
        assert abs(death.predicted_wicket_rate - death.observed_wicket_rate) < 0.15


def test_models_on_league_tables(spark, sf_small):
    winners = queries.match_winner_model(spark, sf_small).collect()
    assert len(winners) == 2
    assert all(0.0 <= r.accuracy <= 1.0 and r.log_loss > 0 for r in winners)
    wickets = queries.wicket_probability_model(spark, sf_small).collect()
    assert {r.season for r in wickets} == {2016, 2017}
    for r in wickets:
        assert 0.0 <= r.predicted_wicket_rate <= 1.0
        assert abs(r.predicted_wicket_rate - r.observed_wicket_rate) < 0.1


def test_wicket_model_counts_every_delivery_row(spark, odd_dir):
    from crease.sources.raw import read_raw

    raw = read_raw(spark, odd_dir, "ball_by_ball")
    result = queries.wicket_probability_model(spark, odd_dir).collect()
    seasons = {r.season for r in result}
    expected = raw.where(raw.season.isin(list(seasons))).count()
    assert sum(r.deliveries for r in result) == expected


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_innings_total_forecast_matches_reference_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_result(queries.innings_total_forecast(spark, source_dir), source_dir, sql_text("innings_total_forecast"))


def test_innings_total_forecast_knows_earlier_seasons_only(spark):
    # Made-up innings as (season, match, powerplay runs, later runs); the total is twice the powerplay plus 10.
    innings = [(2008, 1, 40, 50), (2008, 2, 60, 70), (2009, 3, 50, 0), (2010, 4, 50, 999)]
    rows = [(s, m, 1, over, runs, None) for s, m, early, late in innings for over, runs in ((3, early), (15, late))]
    rows += [(2009, 9, 1, 2, 30, 1), (2009, 8, 1, 12, 30, 1)]  # no later over; no powerplay
    df = spark.createDataFrame(rows, "season int, match_id long, innings_no int, over_id int, runs_scored int, extra_runs int")
    got = {r.match_id: r for r in models.innings_total_forecast(df).collect()}
    assert set(got) == {3, 4}
    assert (got[3].powerplay_runs, got[3].final_total, got[3].baseline_total) == (50, 50, 110.0)
    assert got[3].predicted_total == pytest.approx(110.0)
    assert got[4].baseline_total == pytest.approx(90.0)


def test_models_refuse_to_learn_from_nothing(spark):
    matches = spark.createDataFrame([], MATCH_SCHEMA)
    with pytest.raises(ValueError, match="earlier one to learn from"):
        models.match_winner_model(matches)


def _chases(seasons: range, matches: int) -> list[tuple]:
    """Two overs each way; the side that is ahead after one over of its chase wins."""
    rows = []
    for season in seasons:
        for match in range(matches):
            quick = match % 2
            rows += [(season, match, 1, 1, 6, None, None), (season, match, 1, 2, 6, 0, None)]
            rows += [(season, match, 2, 1, 9 if quick else 2, 0, None), (season, match, 2, 2, 5, None, None if quick else 7)]
    return rows


CHASE_SCHEMA = "season int, match_id long, innings_no int, over_id int, runs_scored int, extra_runs int, player_out long"


def test_chase_win_probability_learns_from_earlier_seasons_only(spark):
    rows = _chases(range(2008, 2011), 40) + [(2010, 99, 2, 1, 4, 0, None), (2010, 98, 1, 1, 4, 0, None)]
    found = {(r.season, r.match_id, r.over_id): r for r in models.chase_win_probability(spark.createDataFrame(rows, CHASE_SCHEMA)).collect()}
    assert len(found) == 2 * 40 * 2  # no first season, no match with one innings
    quick, slow = found[2010, 1, 1], found[2010, 0, 1]
    assert (quick.runs_needed, quick.chase_won, slow.runs_needed, slow.chase_won) == (4, True, 11, False)
    assert quick.baseline_probability == slow.baseline_probability == 0.5
    assert quick.win_probability > 0.8 and slow.win_probability < 0.2
    assert found[2010, 1, 2].win_probability == 1.0

    # Later overs and later seasons turned round leave earlier forecasts as they were.
    turned = [(s, m, i, o, 30 if i == 2 and (s == 2010 or (s == 2009 and o == 2)) else r, e, p) for s, m, i, o, r, e, p in rows]
    again = models.chase_win_probability(spark.createDataFrame(turned, CHASE_SCHEMA)).where("season = 2009 AND over_id = 1").collect()
    assert {r.match_id: r.win_probability for r in again} == {m: r.win_probability for (s, m, o), r in found.items() if (s, o) == (2009, 1)}


def test_chase_win_probability_beats_the_share_of_won_chases(spark, sf_small):
    found = queries.chase_win_probability(spark, sf_small)
    won = F.col("chase_won").cast("double")
    ours, baseline = found.agg(F.avg((F.col("win_probability") - won) ** 2), F.avg((F.col("baseline_probability") - won) ** 2)).first()
    assert ours < 0.9 * baseline


def test_wicket_situations_are_computed_once(spark, sf_small):
    scored = queries.wicket_probability_model(spark, sf_small)
    assert "Window" not in scored._jdf.queryExecution().optimizedPlan().toString()
