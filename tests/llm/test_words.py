"""Shingles of texts with fewer words than a shingle has."""

from __future__ import annotations

import pyarrow as pa
import pytest

from caselens.llm.words import shingles, split_words


@pytest.mark.parametrize("size", range(1, 7))
@pytest.mark.parametrize("texts", [[" ".join("abcdef"[:n])] for n in range(7)] + [["a", "b c", None, ""], ["a b c d e f", "x"]])
def test_short_texts(texts, size):
    _, owner = shingles(split_words(pa.array(texts, pa.string())), size)
    count = [len((x or "").split()) for x in texts]
    assert [owner.tolist().count(i) for i in range(len(texts))] == [max(n - size + 1, 1) if n else 0 for n in count]
