"""A quality classifier on document statistics.

Random Fourier features turn the statistics of a text into a vector whose dot
products approximate a Gaussian kernel.  Each partition sums its part of the
normal equations of a ridge regression on the labels; the sums are solved
once.  Isotonic regression on labelled documents that the ridge did not see
turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.words import pieces, shingles, split_words, utf8
from caselens.session import stored

FEATURES = 256
# Of the standardised statistics.
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
BINS = 200
# Share of the labelled rows that calibrate: one in so many.
CALIBRATE = 5

# Bytes whose share of a text is a statistic.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&<>@^~=+{}[]\\/_",
    "bar": b"|",
    "shout": b"!?",
    "stop": b".,;:",
    "line": b"\n",
    "blank": b" \t",
}
STATISTICS = [*KINDS, "beyond_ascii", "words", "word_bytes", "distinct_words", "distinct_pairs", "distinct_runs"]


class Model(NamedTuple):
    mean: np.ndarray
    deviation: np.ndarray
    weight: np.ndarray
    edges: np.ndarray
    """Outputs of the ridge between which the calibrated values are interpolated."""
    values: np.ndarray


def statistics(column: pa.Array) -> np.ndarray:
    """A row for each text, in the order of ``STATISTICS``."""
    data, bound = utf8(column)
    size = np.diff(bound)
    full = size > 0
    out = np.zeros((len(column), len(STATISTICS)))
    safe = np.maximum(size, 1)
    for k, members in enumerate([*KINDS.values(), range(128, 256)]):
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        if full.any():
            out[full, k] = np.add.reduceat(table[data], bound[:-1][full])
        out[:, k] = np.sqrt(out[:, k] / safe)
    words = split_words(column)
    count = np.diff(words.bound)
    at = len(KINDS) + 1
    out[:, at] = np.log1p(count)
    out[:, at + 1] = np.minimum(size / np.maximum(count, 1), 40)
    for k, run in enumerate((1, 2, 5)):
        _, owner = shingles(words, run)
        out[:, at + 2 + k] = np.bincount(owner, minlength=len(column)) / np.maximum(count - run + 1, 1)
    return out


def _fourier(x: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(5)
    direction = rng.normal(size=(x.shape[1], FEATURES)) / KERNEL_WIDTH
    phase = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(x @ direction + phase), np.ones((len(x), 1))])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        rows = statistics(part.column("text"))
        yield pa.record_batch([part.column("id"), *[pa.array(c) for c in rows.T]], names=["id", *STATISTICS])


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in STATISTICS])


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the statistics of every whole text, kept as a table."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(_measured, f"id {kind}, " + ", ".join(f"{c} double" for c in STATISTICS)), "statistics")


def rising(x: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``good / count``, by weight."""
    blocks: list[list[float]] = []
    for g, n in zip(good, count):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in blocks]) if blocks else np.zeros(0)


def fit(rows: DataFrame) -> Model:
    """Fit on ``rows``: the statistics, ``label`` (0 or 1; others are left
    out) and ``id``, which only decides who calibrates."""
    rows = rows.filter(F.col("label").isin(0, 1)).withColumn("calibrates", F.pmod(F.xxhash64("id"), F.lit(CALIBRATE)) == 0)
    moments = rows.agg(*[f(c) for c in STATISTICS for f in (F.avg, F.stddev_pop)]).first()
    mean = np.array([x or 0.0 for x in moments[::2]])
    deviation = np.array([max(x or 0.0, 1e-6) for x in moments[1::2]])

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = _fourier((_values(batch) - mean) / deviation)
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for one in batch.column("total"):
                total += np.frombuffer(one.as_py())
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    parts = rows.filter(~F.col("calibrates")).select("label", *STATISTICS).mapInArrow(equations, "total binary")
    sums = parts.repartition(8).mapInArrow(added, "total binary").collect()
    total = sum((np.frombuffer(r.total).reshape(FEATURES + 1, -1) for r in sums), np.zeros((FEATURES + 1, FEATURES + 2)))
    n = max(total[-1, -2], 1.0)
    weight = np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    found = _outputs(rows.filter("calibrates").select("id", "label", *STATISTICS), mean, deviation, weight)
    bins = found.groupBy(F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), "output")) * BINS).alias("bin"))
    bins = sorted(bins.agg(F.avg("output"), F.sum("label"), F.count("*")).collect())  # at most 2 * BINS + 1 rows
    if not bins:
        return Model(mean, deviation, weight, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    _, x, good, count = (np.array(c, float) for c in zip(*bins))
    return Model(mean, deviation, weight, x, rising(x, good, count))


def _outputs(rows: DataFrame, mean: np.ndarray, deviation: np.ndarray, weight: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output = _fourier((_values(batch) - mean) / deviation) @ weight
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "output": pa.array(output)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, label int, output double")


def scored(rows: DataFrame, model: Model) -> DataFrame:
    """``id`` and ``score``, the probability of a good text, for all measured
    rows; empty texts are scored by their statistics like others."""
    found = _outputs(rows.withColumn("label", F.lit(0)).select("id", "label", *STATISTICS), *model[:3])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.interp(batch.column("output").to_numpy(), model.edges, model.values)
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(np.clip(score, 0, 1))})

    return found.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
