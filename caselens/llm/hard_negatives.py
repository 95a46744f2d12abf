"""Hard negatives for contrastive training, with exact integer scores.

An item is a labelled vector, and its score with an anchor is the inner
product of their components in fixed point.  For each anchor, the best other
items of its label are positives; its hard negatives are the best items of
other labels whose score lies in a window below that of the positive.

Float32 matrix products are fast but exact only up to 2**24.  So scores are
computed in a residue number system: the components modulo several small
primes are multiplied as float32 matrices, each product is exact, and Chinese
remaindering gives the signed score from its residues.

Anchors are taken ``ANCHORS`` at a time and sent to every task, which runs
through its items in blocks and keeps the best ones of each anchor.  The
window depends on the positives, so there are two such passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.words import binary_column
from caselens.session import stored

# Anchors broadcast at once, anchors of one matrix product, and items of it.
ANCHORS, ROWS, ITEMS = 32768, 512, 4096
# Squared norms stay below this, so that scores and their multiples fit 64 bits.
LARGEST = 2**48
_NONE = np.iinfo(np.int64).min


def primes(dimensions: int, bound: int) -> list[int]:
    """Odd primes whose residues, multiplied over so many dimensions, add up
    exactly in float32, and which tell all scores within +-``bound`` apart.
    Both limits leave room for digits that rounding puts half a prime off."""
    limit = int(min(2 * (2**23 / max(dimensions, 1)) ** 0.5, 2**12))
    chosen, product = [], 1
    for p in range(limit - 1 + limit % 2, 2, -2):
        if product > 4 * bound:
            break
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
    if product <= 4 * bound:
        raise ValueError(f"vectors of {dimensions} dimensions are too long for exact scores")
    return chosen


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """x modulo an odd p, between -p/2 and p/2."""
    return x - p * np.rint(x / p)


def residues(x: np.ndarray, moduli: list[int]) -> list[np.ndarray]:
    return [_centred(x, p).astype(np.float32) for p in moduli]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], moduli: list[int]) -> np.ndarray:
    """Inner products of the rows whose residues are given."""
    total, weight, digits = 0, 1, []
    for x, y, p in zip(a, b, moduli):
        digit = _centred(x @ y.T, np.float32(p))
        # Take off the digits found so far and divide by their weight, modulo p.
        place = 1
        for d, q in zip(digits, moduli):
            digit = _centred(digit - d * np.float32(_centred(place, p)), np.float32(p))
            place *= q
        digit = _centred(digit * np.float32(_centred(pow(place, -1, p), p)), np.float32(p))
        digits.append(digit)
        total = total + digit.astype(np.int64) * weight
        weight *= p
    return total


class _Best:
    """The k best items of each row: highest score, then smallest id."""

    def __init__(self, rows: int, k: int):
        self.score, self.id = np.full((rows, k), _NONE), np.full((rows, k), np.iinfo(np.int64).max)

    def add(self, rows: slice, score: np.ndarray, ids: np.ndarray) -> None:
        """``ids`` ascend; a score of ``_NONE`` doesn't count."""
        k, n = self.score.shape[1], len(ids)
        # Score and place in one number; the earlier of equal scores is larger.
        key = np.where(score == _NONE, _NONE, score * n + np.arange(n)[::-1])
        if n > k:
            key = np.partition(key, n - k, axis=1)[:, n - k :]
        gone = key == _NONE
        score = np.concatenate((self.score[rows], np.where(gone, _NONE, key // n)), axis=1)
        id_ = np.concatenate((self.id[rows], np.where(gone, np.iinfo(np.int64).max, ids[n - 1 - key % n])), axis=1)
        order = np.lexsort((id_, -1 - score), axis=1)[:, :k]  # -1 - x turns the order round without overflow
        self.score[rows], self.id[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(id_, order, 1)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    data = b"".join(x.ljust(4 * dimensions, b"\0") for x in column.to_pylist())
    return np.frombuffer(data, np.int32).reshape(len(column), dimensions).astype(np.float64)


def _fixed_point(scale: int):
    """Components as whole numbers; drops the rows that can take no part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("vector")
            size = pc.list_value_length(vector).to_numpy(zero_copy_only=False)
            # A null component is not a number here.
            value = np.floor(scale * vector.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            norm = np.bincount(np.repeat(np.arange(len(size)), size), value * value, len(size))
            fits = norm < LARGEST
            value = np.where(np.repeat(fits, size), value, 0).astype(np.int32)
            out = pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "anchor": batch.column("anchor"), "size": pa.array(size.astype(np.int32)),
                                   "norm": pa.array(np.where(fits, norm, 0).astype(np.int64)), "vector": binary_column(value, size)})
            yield out.filter(pa.array(fits))

    return run


class _Search(NamedTuple):
    """Anchors with their residues; ``goals`` are the ids and scores of their
    positives, or none while those are sought."""

    ids: np.ndarray
    labels: np.ndarray
    residues: list[np.ndarray]
    moduli: list[int]
    dimensions: int
    goals: tuple[np.ndarray, np.ndarray] | None
    k: int
    low: int
    high: int


_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _searched(spark: SparkSession, rows: DataFrame, search: _Search) -> DataFrame:
    """The best items of every task for each anchor, or each of its goals."""
    sent = spark.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s: _Search = sent.value
        best = [_Best(len(s.ids), s.k) for _ in range(s.goals[0].shape[1] if s.goals else 1)]
        for whole in batches:
            for at in range(0, whole.num_rows, ITEMS):
                part = whole.slice(at, ITEMS).sort_by("id")
                item, label = part.column("id").to_numpy(), part.column("label").to_numpy()
                theirs = residues(_matrix(part.column("vector"), s.dimensions), s.moduli)
                for a in range(0, len(s.ids), ROWS):
                    rows = slice(a, a + ROWS)
                    score = exact_scores([x[rows] for x in s.residues], theirs, s.moduli)
                    same = s.labels[rows, None] == label
                    if s.goals is None:
                        best[0].add(rows, np.where(same & (s.ids[rows, None] != item), score, _NONE), item)
                        continue
                    other = np.where(same, _NONE, score)
                    for top, aim in zip(best, s.goals[1][rows].T):
                        # 100 * score lies between low * aim and high * aim.
                        least, most = -(-s.low * aim // 100), s.high * aim // 100
                        least = np.where(aim == _NONE, 1, least)
                        most = np.where(aim == _NONE, 0, most)
                        top.add(rows, np.where((least[:, None] <= other) & (other <= most[:, None]), other, _NONE), item)
        for i, top in enumerate(best):
            row, place = np.nonzero(top.score != _NONE)
            goal = [x[row, i] if s.goals else np.zeros(len(row), np.int64) for x in s.goals or (None, None)]
            yield pa.record_batch([pa.array(x) for x in (s.ids[row], *goal, top.id[row, place], top.score[row, place])],
                                  ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return rows.select("id", "label", "vector").mapInArrow(run, _FOUND)


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The first ``k`` rows of each key with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(items: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Mine hard negatives for the rows of ``items`` that ``is_anchor`` marks.

    A component x counts as floor(``scale`` * x).  An anchor's positives are
    its ``positives`` best other items of the same label; for each, the
    ``negatives`` best items of other labels follow whose score is from
    ``low`` to ``high`` percent of the positive's.  Higher scores come first,
    then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such items has no rows.  Rows take
    no part if the id, the label, the vector or one of its components is null
    or not finite, or if a squared norm reaches 2**48, where scores could
    leave 64 bits.  Shorter vectors go on with zeros.  A repeated id is one
    anchor, and its rows are never each other's positives; elsewhere each row
    counts.  Ids are whole numbers."""
    spark = items.sparkSession
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                        F.col(vector_col).alias("vector"), F.col(label_col).isNotNull().alias("labelled"))
    rows = rows.filter("id is not null and labelled and vector is not null").drop("labelled")
    rows = stored(rows.mapInArrow(_fixed_point(scale), "id long, label long, anchor boolean, size int, norm long, vector binary"), "vectors")
    most = rows.agg(F.max("size").alias("size"), F.max("norm").alias("norm"), F.count(F.when(F.col("anchor"), 1)).alias("anchors")).first()
    moduli = primes(most["size"] or 0, most["norm"] or 0)
    chunks = -(-most["anchors"] // ANCHORS)
    found = []
    for chunk in range(chunks):
        asked = rows.filter(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk)).dropDuplicates(["id"]).select("id", "label", "vector").toArrow().combine_chunks()
        ids, labels = asked["id"].to_numpy(), asked["label"].to_numpy()
        anchors = ids, labels, residues(_matrix(asked["vector"], most["size"]), moduli)
        search = lambda goals, k: _searched(spark, rows, _Search(*anchors, moduli, most["size"], goals, k, low, high))
        best = stored(_first(search(None, positives), positives, "anchor_id"), "positives").toArrow()
        goal_id, goal_score = (np.full((len(ids), positives), _NONE) for _ in range(2))
        order = np.argsort(ids)
        place = order[np.searchsorted(ids, best["anchor_id"].to_numpy(), sorter=order)], best["rank"].to_numpy() - 1
        goal_id[place], goal_score[place] = best["id"].to_numpy(), best["score"].to_numpy()
        found.append(stored(_first(search((goal_id, goal_score), negatives), negatives, "anchor_id", "positive_id"), "negatives"))
    if not found:
        found = [spark.createDataFrame([], _FOUND + ", rank int")]
    return reduce(DataFrame.unionAll, found).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
