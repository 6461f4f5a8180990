"""Player strengths: equal to the penalised least-squares solution, solved directly."""

from __future__ import annotations

import numpy as np
import pytest

from crease.operators.strengths import player_strengths

SCHEMA = "striker long, bowler long, runs_scored int"


def _solved(rows: list[tuple], penalty: float) -> dict[tuple[str, int], float]:
    rows = [r for r in rows if None not in r]
    players = sorted({("striker", s) for s, _, _ in rows} | {("bowler", b) for _, b, _ in rows})
    at = {player: k for k, player in enumerate(players)}
    design = np.zeros((len(rows), len(players)))
    for k, (striker, bowler, _) in enumerate(rows):
        design[k, at["striker", striker]] = design[k, at["bowler", bowler]] = 1
    runs = np.array([r for _, _, r in rows], float)
    strength = np.linalg.solve(design.T @ design + penalty * np.eye(len(players)), design.T @ (runs - runs.mean()))
    return {player: runs.mean() + strength[k] for player, k in at.items()}


@pytest.mark.parametrize("penalty", [1.0, 100.0])
def test_equals_the_direct_solution(spark, penalty):
    draw = np.random.default_rng(3)
    # Player 1 faces a third of all balls; player 5 bats and bowls; some facts are missing.
    rows = [(int(draw.choice([1, 2, 3, 4, 5], p=[0.4, 0.2, 0.2, 0.1, 0.1])), int(draw.integers(5, 9)), int(draw.integers(0, 7))) for _ in range(600)]
    rows += rows[:50] + [(None, 5, 4), (1, None, 4), (1, 5, None), (90, 91, 6)]
    found = player_strengths(spark.createDataFrame(rows, SCHEMA), penalty).collect()
    want = _solved(rows, penalty)
    assert {(r.role, r.player_id) for r in found} == want.keys()
    for r in found:
        own = [x[2] for x in rows if None not in x and x[r.role == "bowler"] == r.player_id]
        assert (r.deliveries, r.plain_average) == (len(own), pytest.approx(np.mean(own)))
        assert r.adjusted_average == pytest.approx(want[r.role, r.player_id], rel=1e-4)


def test_no_rows_and_no_runs(spark):
    assert player_strengths(spark.createDataFrame([(None, 1, 2)], SCHEMA)).collect() == []
    still = player_strengths(spark.createDataFrame([(1, 2, 0), (1, 3, 0)], SCHEMA)).collect()
    assert {r.adjusted_average for r in still} == {0.0}
