"""The most similar judgments against a comparison of all pairs."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselens.operators import alike
from caselens.sources.tables import read_table


def all_similarities(texts):
    """Names, and the matrix of similarities computed in full."""
    terms = {}
    for name, text in texts:
        found = {a + b for a, b in zip(text or "", (text or "")[1:]) if "一" <= a <= "鿿" and "一" <= b <= "鿿"}
        if found:
            terms[name] = found
    number = {t: i for i, t in enumerate(sorted(set().union(*terms.values())))}
    table = np.zeros((len(terms), len(number)))
    for i, found in enumerate(terms.values()):
        table[i, [number[t] for t in found]] = 1
    table *= np.log(len(terms) / table.sum(axis=0))
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)
    return list(terms), table @ table.T


@pytest.mark.parametrize("scale, cell", [("sf0.01", alike.CELL), ("sf0.01", 30), ("sf0.1", 300)])
def test_nearly_the_best_are_found(spark, data_root, monkeypatch, scale, cell):
    monkeypatch.setattr(alike, "CELL", cell)
    monkeypatch.setattr(alike, "BLOCK", max(cell, 100))
    corpus = read_table(spark, f"{data_root}/{scale}", "corpus")
    names, want = all_similarities([(r.source_file, r.text) for r in corpus.collect()])
    np.fill_diagonal(want, 0)
    place, got = {x: i for i, x in enumerate(names)}, collections.defaultdict(dict)
    for r in alike.similar_cases(corpus).collect():
        assert r.similar_file not in got[r.source_file] and r.similar_file != r.source_file
        assert math.isclose(r.similarity, want[place[r.source_file], place[r.similar_file]], rel_tol=1e-9)
        got[r.source_file][r.similar_file] = r.similarity
    best = np.sort(want, axis=1)[:, -5:].sum(axis=1)
    assert max(map(len, got.values())) == 5
    assert np.mean([sum(got[x].values()) >= 0.95 * b for x, b in zip(names, best)]) >= 0.95


def test_odd_texts(spark):
    texts = [("a", "合同纠纷"), ("b", "合同纠纷"), ("c", "借款纠纷"), ("d", None), ("e", ""), ("f", "abc 法"), ("g", "租赁")]
    df = spark.createDataFrame(texts, "source_file string, text string")
    got = {(r.source_file, r.similar_file): r.similarity for r in alike.similar_cases(df).collect()}
    assert set(got) == {("a", "b"), ("b", "a"), ("a", "c"), ("c", "a"), ("b", "c"), ("c", "b")} and got["a", "b"] == pytest.approx(1)
    assert alike.similar_cases(df.limit(0)).count() == 0
    assert alike.similar_cases(df.filter(F.col("source_file") == "a")).count() == 0


def test_sketches_are_made_where_texts_meet(spark, sf01):
    # A sketch is larger than most texts' terms, and each text looks into several cells.
    plan = alike.similar_cases(read_table(spark, sf01, "corpus"))._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "sketch" not in plan
