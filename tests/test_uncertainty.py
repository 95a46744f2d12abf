"""Corrected shares by hand, and intervals that hold the true rate as often as
they say."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from caselens.operators import uncertainty


def test_corrected_shares(spark):
    ruled = spark.createDataFrame([(f"w{i}", "win") for i in range(6)] + [("l1", "loss"), ("l2", "loss")], "source_file string, outcome string")
    reviews = spark.createDataFrame([("w0", "win"), ("w1", "win"), ("w2", "part"), ("gone", "loss")], "source_file string, checked_outcome string")
    got = {r.outcome: (r.n_rule, r.rule_share, r.corrected_share) for r in uncertainty.corrected_shares(ruled, reviews).collect()}
    assert got == {"win": (6, 0.75, pytest.approx(0.5)), "part": (0, 0.0, pytest.approx(0.25)), "loss": (2, 0.25, pytest.approx(0.25))}
    same = uncertainty.corrected_shares(ruled, reviews.filter("checked_outcome = 'win'")).collect()
    assert all(r.rule_share == pytest.approx(r.corrected_share) for r in same)
    assert uncertainty.corrected_shares(ruled.limit(0), reviews).count() == 0


def test_intervals_match_all_draws(spark):
    rows = [("A", 1.0), (" A ", 0.0), ("B", 1.0), ("C", 0.5), ("C", 0.5), ("", 0.0), (None, 1.0), ("D", None)]
    df = spark.createDataFrame([(c, "k", "p" if c != "B" else "q", s) for c, s in rows], "court string, cause_key string, province_key string, score double")
    got = {(r.grouped_by, r.value): r for r in uncertainty.win_rate_intervals(df).collect()}
    courts = [(2, 1.0), (1, 1.0), (2, 1.0), (2, 1.0)]
    rates = np.array([sum(courts[i][1] for i in pick) / sum(courts[i][0] for i in pick) for pick in itertools.product(range(4), repeat=4)])
    r = got["cause", "k"]
    assert (r.n, r.n_courts, r.win_rate) == (7, 4, 0.5714)
    assert (rates < r.low - 1e-9).mean() <= 0.04 and (rates <= r.low + 1e-9).mean() >= 0.01
    assert (rates > r.high + 1e-9).mean() <= 0.04 and (rates >= r.high - 1e-9).mean() >= 0.01
    assert (got["province", "q"].low, got["province", "q"].high) == (1.0, 1.0)
    assert uncertainty.win_rate_intervals(df.limit(0)).count() == 0


def test_intervals_cover_the_true_rate(spark):
    # Made-up groups of courts that differ in how often plaintiffs win.
    rng, rows = np.random.default_rng(1), []
    for group in range(150):
        for court in range(40):
            chance = rng.beta(4, 4)
            rows += [(f"{group}-{court}", str(group), "p", float(rng.random() < chance)) for _ in range(6)]
    df = spark.createDataFrame(rows, "court string, cause_key string, province_key string, score double")
    got = uncertainty.win_rate_intervals(df).filter("grouped_by = 'cause'").collect()
    assert 0.88 <= np.mean([r.low <= 0.5 <= r.high for r in got]) <= 0.99
