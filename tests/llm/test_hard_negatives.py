"""Hard negatives against plain integer scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselens.llm import hard_negatives as mining


@pytest.mark.parametrize("dimensions, largest", [(64, 256), (1, 2**22), (5, 2**21), (1000, 40), (3, 0)])
def test_scores_from_residues_are_exact(dimensions, largest):
    rng = np.random.default_rng(dimensions)
    a, b = (rng.integers(-largest, largest + 1, (n, dimensions)) for n in (20, 30))
    a[0], b[0] = largest, -largest
    moduli = mining.primes(dimensions, dimensions * largest**2)
    found = mining.exact_scores(mining.residues(a.astype(float), moduli), mining.residues(b.astype(float), moduli), moduli)
    assert (found == a @ b.T).all()


def _mined(rows, positives, negatives, low, high):
    out = []
    fixed = {i: np.floor(256 * np.array(v + [0.0] * (3 - len(v)))).astype(int) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    for a in (i for i in fixed if i % 4 == 0):
        order = sorted(((-int(fixed[a] @ v), i) for i, v in fixed.items() if i != a))
        for s, p in [(-s, i) for s, i in order if label[i] == label[a]][:positives]:
            window = [(-n, i) for n, i in order if label[i] != label[a] and low * s <= -100 * n <= high * s]
            out += [(a, p, rank, i, s, n) for rank, (n, i) in enumerate(window[:negatives], 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Few values, so that many scores tie.
    rows = [(i, [float(x) for x in rng.choice([-0.5, 0.1, 0.25, 1.0], 3)], "ab"[i % 3 == 0]) for i in range(90)]
    rows += [(400, [1.0], "a"), (404, [], "b")]
    odd = [(None, [1.0, 1.0, 1.0], "a"), (408, None, "a"), (412, [1.0, None, 1.0], "b"), (416, [float("nan"), 1.0, 1.0], "b"),
           (420, [float("inf"), 1.0, 1.0], "a"), (424, [1.0, 1.0, 1.0], None), (428, [1e30, 1.0, 1.0], "a")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string").withColumn("score", F.lit(1)).repartition(3)
    want = _mined(rows, 3, 4, 30, 90)
    for size in (mining.ANCHORS, 5):
        monkeypatch.setattr(mining, "ANCHORS", size)
        monkeypatch.setattr(mining, "ROWS", 4)
        found = mining.hard_negatives(df, F.col("vec_id") % 4 == 0, positives=3, negatives=4)
        assert sorted(tuple(r) for r in found.collect()) == want and want
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") % 4 == 0).count() == 0
    assert mining.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_repeated_rows(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (2, [0.5], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = mining.hard_negatives(df, F.col("vec_id") == 0).collect()
    assert [(r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in found] == [(0, 1, 1, 2), (0, 1, 2, 2)]
