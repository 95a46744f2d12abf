"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter n-grams (one to three letters, with word
ends), weighted by term frequency and inverse document frequency and scaled
to length one.  Each language has several centroids, found by clustering its
labelled vectors, and a text gets the language of the centroid with the
largest cosine.  A text is rejected when it has no letter, or when it lies
further from every centroid than labelled texts of its length do.

The model is fitted on at most ``PER_LANGUAGE`` labelled texts of each
language, those with the smallest hash; every text is classified whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.words import pieces

UNKNOWN = "und"
DIMENSIONS = 2048
CENTROIDS = 4
PER_LANGUAGE = 1000
# Lengths are grouped by powers of two up to this many letters.
LENGTH_CLASSES = 12
# A text is too far when its cosine is below this share of the least one seen.
SLACK = 0.3


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    """One row for each centroid."""
    language_of: np.ndarray
    """The language number of each centroid."""
    least: np.ndarray
    """The least accepted cosine for each length class."""


_code_is_letter = np.zeros(0, bool)


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _code_is_letter
    if not len(_code_is_letter):
        _code_is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _code_is_letter[codes]


def ngram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed n-grams (a row for each text), and letters in each text."""
    out, letters = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if not text:
            continue
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter(codes)
        letters[i] = np.count_nonzero(letter)
        if not letters[i]:
            continue
        # Anything between words counts as one blank.
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes = np.concatenate(([0], np.where(letter, codes, 0)[keep], [0])).astype(np.uint64)
        one = codes * np.uint64(0x9E3779B97F4A7C15)
        two = (one[:-1] ^ np.uint64(0xABCD)) * np.uint64(0xBF58476D1CE4E5B9) + one[1:]
        three = (two[:-1] ^ np.uint64(0x1234)) * np.uint64(0x94D049BB133111EB) + one[2:]
        for grams in (one, two, three):
            mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            out[i] += np.bincount((mixed >> np.uint64(53)).astype(np.int64), minlength=DIMENSIONS)
    return out, letters


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int = CENTROIDS, turns: int = 15) -> np.ndarray:
    """Spherical k-means; each first centre is the vector furthest from those before."""
    centres = [vectors.mean(axis=0)]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(turns):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[own == j].mean(axis=0) if np.any(own == j) else centres[j] for j in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _length_class(letters: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(letters, 1)).astype(np.int64), LENGTH_CLASSES - 1)


def _sampled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        counts, letters = ngram_counts(part.column("text").to_pylist())
        full = letters > 0
        yield pa.record_batch({
            "language": part.column("language").filter(pa.array(full)), "letters": pa.array(letters[full]),
            "counts": pa.array([row.astype(np.float32).tobytes() for row in counts[full]], pa.binary()),
        })


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", per_language: int = PER_LANGUAGE) -> Model:
    """Fit on ``labelled``; rows without text, letters or language are left
    out.  Ids only serve to draw the sample."""
    rows = labelled.select(F.xxhash64(id_col, text_col).alias("order"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    # A hash range that holds the sample with near certainty keeps the ranking small.
    keyed = rows.dropna()
    share = keyed.groupBy("language").agg(F.count("*").alias("n"))
    low = F.lit(-(2.0**63)) + F.lit(2.0**64) * (per_language + 8 * per_language**0.5 + 50) / F.col("n")
    # One row for each language, as in the model itself.
    near = keyed.join(F.broadcast(share), "language").filter(F.col("order") <= low)
    first = near.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("order"))).filter(F.col("place") <= per_language)
    sample = first.select("text", "language").mapInArrow(_sampled_counts, "language string, letters long, counts binary").toPandas()
    languages = sorted(sample["language"].unique())
    if not languages:
        return Model([], np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, np.int64), np.zeros(LENGTH_CLASSES))
    counts = np.frombuffer(b"".join(sample["counts"]), np.float32).reshape(-1, DIMENSIONS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors = unit_vectors(counts, idf)
    found = [_clusters(vectors[(sample["language"] == x).to_numpy()]) for x in languages]
    centroids = np.concatenate(found).astype(np.float32)
    owner = np.repeat(np.arange(len(languages)), [len(x) for x in found])
    best, length = (vectors @ centroids.T).max(axis=1), _length_class(sample["letters"].to_numpy())
    # Short texts lie further off, so a class takes the least cosine of its own and all longer ones.
    least = np.array([best[length >= c].min() if np.any(length >= c) else best.min() for c in range(LENGTH_CLASSES)])
    return Model(languages, idf, centroids, owner, least * SLACK * np.minimum(1, np.arange(1, LENGTH_CLASSES + 1) / 6))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``language`` (``und`` for a text that
    is null or has no letter, or when the model knows no language), ``score``
    (the cosine, 0 to 1) and ``rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        for part in pieces(batches):
            counts, letters = ngram_counts(part.column("text").to_pylist())
            if m.languages:
                cosine = unit_vectors(counts, m.idf) @ m.centroids.T
                best, score = m.language_of[cosine.argmax(axis=1)], np.clip(cosine.max(axis=1), 0, 1).astype(float)
            else:
                best, score = np.full(len(letters), -1), np.zeros(len(letters))
            none = letters == 0
            best, score = np.where(none, -1, best), np.where(none, 0.0, score)
            yield pa.record_batch({"id": part.column("id"), "language": pa.array(names[best], pa.string()), "score": pa.array(score),
                                   "rejected": pa.array((best < 0) | (score < m.least[_length_class(letters)]))})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(run, f"id {kind}, language string, score double, rejected boolean")
    return found.withColumnRenamed("id", id_col)


def with_known_language(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the model rejects; rows and columns
    otherwise as they are.  A model that knows no language, as nothing was
    labelled, rejects only texts without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(text: pd.Series) -> pd.Series:
        m, out = shared.value, []
        for at in range(0, len(text), 1000):
            counts, letters = ngram_counts([x if isinstance(x, str) else None for x in text.iloc[at : at + 1000]])
            if not m.languages:
                out.append(letters > 0)
                continue
            best = (unit_vectors(counts, m.idf) @ m.centroids.T).max(axis=1)
            out.append((letters > 0) & (best >= m.least[_length_class(letters)]))
        return pd.Series(np.concatenate(out) if out else [], dtype=bool)

    return docs.filter(known(F.col(text_col)))
