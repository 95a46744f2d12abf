"""Spelling variants against a search that compares all pairs of words."""

from __future__ import annotations

import random

import pytest

from caselens.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _forms(counts, times=2):
    forms = {}
    for word, n in counts.items():
        near = [x for x in counts if _near(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = (best if best and counts[best] >= times * n else None, len(near))
    rows = {}
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows[word] = (form, root, counts[word], n_near, counts[form] if form else None)
    return rows


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_forms_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TILE", 7)
    rng = random.Random(3)
    # Few letters and short words, so that most words have near ones, and pairs that share both halves.
    counts = {"".join(rng.choice("abÉ") for _ in range(rng.randint(5, 8))): rng.choice((3, 4, 9, 20, 70)) for _ in range(250)}
    counts |= {"aaaaa": 3, "aaaaaa": 6, "x" * 3000: 3, "x" * 3001: 6}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("abcd", 1)] * 3 + [("rareword", 1)] * 2
    found = spelling.word_forms(spark.createDataFrame(rows, "word string, n int").repartition(3)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == _forms(counts)
    assert len(found) == len(counts)


def test_words_are_runs_of_letters(spark):
    df = spark.createDataFrame([(1, "Don't stop, ÀÉ x2Y"), (2, None), (3, ""), (None, "END")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words(df).collect()] == [(1, "don"), (1, "t"), (1, "stop"), (1, "ÀÉ"), (1, "x"), (1, "y"), (None, "end")]
    assert spelling.word_forms(spelling.words(df.limit(0))).count() == 0
    with pytest.raises(ValueError):
        spelling.word_forms(spelling.words(df), times=1)
