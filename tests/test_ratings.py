"""Graph and rating jobs against plain Python and NumPy on small built graphs."""

from __future__ import annotations

import numpy as np
import pytest


@pytest.fixture(scope="module")
def duels(spark):
    # A made-up duel list: repeats, a player who never wins (dangling in the
    # loser-to-winner graph) and a separate pair.
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (4, 1), (2, 4), (5, 6), (1, 3), (3, 2), (4, 7)]
    return pairs, spark.createDataFrame(pairs, "winner long, loser long")


def _held_out_loss(model, views) -> float:
    scored = model.transform(views).select("won", "probability").collect()
    p = np.array([r["probability"][1] for r in scored])
    y = np.array([r["won"] for r in scored])
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_expected_kill_model_scores_every_armed_duel(spark, sf001):
    from fraglens import jobs
    got = jobs.expected_kill_model(spark, sf001)
    assert got.columns == ["player_id", "ign", "duels", "wins", "expected_wins", "kills_above_expected"]
    rows = got.collect()
    assert rows and sum(r["duels"] for r in rows) == 2 * sum(r["wins"] for r in rows)
    # With an intercept the fitted probabilities sum to the observed wins.
    assert sum(r["kills_above_expected"] for r in rows) == pytest.approx(0.0, abs=1e-3)


def test_practice_duels_are_scored_on_matches_never_seen(spark, sf001, odd):
    from fraglens import jobs
    for folder in (sf001, odd):
        rows = jobs.expected_kill_model_scores(spark, folder).collect()
        assert all(0 < r["p_a"] < 1 and r["player_a"] < r["player_b"] for r in rows)
        unseen = [r["p_a"] if r["a_won"] else 1 - r["p_a"] for r in rows if r["match_id"] % 5 == 0]
        assert all(r["held_out"] == (r["match_id"] % 5 == 0) for r in rows)
        assert -np.mean(np.log(unseen)) < 0.605
