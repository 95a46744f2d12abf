"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles, a MinHash signature and a
   digest of the set.  Texts with equal sets are one from here on, so a text
   copied a million times costs one row.
2. Signatures are cut into bands; texts that agree on a whole band share a
   bucket.  A pair at the threshold misses all bands with a probability of
   about five in a million.
3. Candidates are compared in batches of hashes.  After each batch, a pair
   is dropped once the posterior probability that its similarity reaches the
   threshold is below ``MISS``.  Survivors are confirmed on their full sets.
4. Links become connected components.

A bucket is never expanded into all its pairs.  Its members are compared with
one centre first, which joins most copies.  Members that are still in
different components are then compared with each other: as pairs in a small
bucket, in blocks inside a task in a large one, where only links that join
components come out.  So no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.words import binary_column, mixed, pieces, shingles, split_words
from caselens.operators.graph import connected_components
from caselens.session import stored

BANDS, ROWS = 40, 6
HASHES = BANDS * ROWS
BATCH = 24
MISS = 1e-6
# Buckets with more texts are compared in blocks of up to so many.
SMALL, BLOCK = 32, 2000

_rng = np.random.default_rng(11)
_FACTOR = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def fewest_matches(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(hashes compared, fewest matches to go on) after each batch.

    With a uniform prior and m matches in n hashes, the posterior chance of a
    similarity of at least t is that of at most m successes in n + 1 trials
    with success rate t."""
    steps = []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, 0
        while True:
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if below >= miss:
                break
            m += 1
        steps.append((n, m))
    return steps


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            sets, owner = shingles(split_words(part.column("text")), size)
            count = np.bincount(owner, minlength=part.num_rows)
            full = np.flatnonzero(count)
            digest = np.zeros((2, part.num_rows), np.uint64)
            signature = np.zeros((len(full), HASHES), np.uint16)
            if len(full):
                start = np.searchsorted(owner, full)
                digest[0, full] = np.add.reduceat(mixed(sets), start)
                digest[1, full] = np.add.reduceat(mixed(sets ^ np.uint64(0x5DEECE66D)), start)
                for i in range(HASHES):
                    least = np.minimum.reduceat(sets * _FACTOR[i] + _SHIFT[i], start)
                    signature[:, i] = mixed(least) >> np.uint64(48)
            yield pa.record_batch({
                "id": part.column("id"), "n": pa.array(count.astype(np.int64)),
                "d1": pa.array(digest[0].view(np.int64)), "d2": pa.array(digest[1].view(np.int64)),
                "signature": binary_column(signature.ravel(), np.where(count > 0, HASHES, 0)),
            })

    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), HASHES)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            part = whole.slice(at, 2000)
            bands = _matrix(part.column("signature")).reshape(part.num_rows, BANDS, ROWS).astype(np.uint64)
            key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
            for i in range(ROWS):
                key = mixed(key * np.uint64(65537) + bands[:, :, i])
            yield pa.record_batch({"bucket": pa.array(key.ravel().view(np.int64)), "band": pa.array(np.tile(np.arange(BANDS, dtype=np.int16), part.num_rows)),
                                   "id": part.column("id").take(pa.array(np.repeat(np.arange(part.num_rows), BANDS)))})


def _likely(threshold: float):
    """Keep the pairs whose signatures may belong to similar texts."""
    steps = fewest_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                part = whole.slice(at, 2000)
                a, b = _matrix(part.column("one")), _matrix(part.column("two"))
                alive, found, done = np.arange(part.num_rows), np.zeros(part.num_rows, np.int64), 0
                for n, least in steps:
                    found[alive] += (a[alive, done:n] == b[alive, done:n]).sum(axis=1)
                    alive, done = alive[found[alive] >= least], n
                yield part.select(["src", "dst"]).take(pa.array(alive))

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            sets, owner = shingles(split_words(part.column("text")), size)
            yield pa.record_batch({"id": part.column("id"), "shingles": binary_column(sets, np.bincount(owner, minlength=part.num_rows))})

    return run


def _confirmed(percent: int):
    """Keep the pairs with 100 * shared shingles >= percent * all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                keep = []
                for one, two in zip(part.column("one"), part.column("two")):
                    a, b = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
                    shared = int(np.count_nonzero(b[place] == a))
                    keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
                yield part.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return run


def _between(threshold: float, percent: int):
    """Links between components among the texts of one bucket, or between two
    parts of a large one.  A pair that shares an earlier band is left to that
    band's bucket."""
    steps = fewest_matches(threshold)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
        bands = signature.reshape(-1, BANDS, ROWS)[:, : table["band"][0].as_py()]
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        size, every = np.array([len(x) for x in sets]), np.concatenate(sets)
        start = np.concatenate(([0], np.cumsum(size)))
        part = table["part"].to_numpy()
        apart = table["one"][0].as_py() != table["two"][0].as_py()
        _, group = np.unique(table["component"].to_numpy(), return_inverse=True)
        src, dst = [], []
        for i in np.flatnonzero(group != np.bincount(group).argmax()):
            other = np.flatnonzero((group != group[i]) & ((part != part[i]) | (not apart)))
            other = other[100 * np.minimum(size[other], size[i]) >= percent * np.maximum(size[other], size[i])]
            other = other[~(bands[other] == bands[i]).all(axis=2).any(axis=1)]
            found, done = np.zeros(len(other), np.int64), 0
            for n, least in steps:
                found += (signature[other, done:n] == signature[i, done:n]).sum(axis=1)
                other, found, done = other[found >= least], found[found >= least], n
            if not len(other):
                continue
            count = size[other]
            first = np.concatenate(([0], np.cumsum(count)[:-1]))
            theirs = every[np.repeat(start[other] - first, count) + np.arange(count.sum())]
            place = np.minimum(np.searchsorted(sets[i], theirs), size[i] - 1)
            shared = np.add.reduceat((sets[i][place] == theirs).astype(np.int64), first)
            for j in other[100 * shared >= percent * (count + size[i] - shared)]:
                if group[j] != group[i]:
                    src.append(i)
                    dst.append(j)
                    group[group == group[j]] = group[i]
        return pa.table({"src": table["id"].take(pa.array(src, pa.int64())), "dst": table["id"].take(pa.array(dst, pa.int64()))})

    return run


def _both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` with the value of either end as ``one`` and ``two``."""
    one = table.select(F.col("id").alias("src"), F.col(value).alias("one"), F.col("n").alias("n_one"))
    two = table.select(F.col("id").alias("dst"), F.col(value).alias("two"), F.col("n").alias("n_two"))
    return pairs.join(one, "src").join(two, "dst")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, directly or over others.

    Words are runs without white space, A-Z lower-cased.  Returns one row per
    input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id
    of its group) and ``kept`` (true for that document).  A null text or one
    without words is alone in its group.  Rows that repeat an id stand for
    one document and share its group.  A row without an id never counts as
    the kept one.  Other columns are ignored."""
    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(narrow.mapInArrow(_sketches(size), f"id {kind}, n long, d1 long, d2 long, signature binary"), "sketches")
    filled = sketches.filter("n > 0")
    heads = filled.groupBy("d1", "d2").agg(F.min("id").alias("head"))
    # Equal digests have equal signatures, so the head's own row serves all.
    texts = filled.join(heads.select(F.col("head").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    buckets = texts.select("id", "signature").mapInArrow(_buckets, f"bucket long, band short, id {kind}")
    crowded = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low != high")
    shared = stored(buckets.join(crowded.select("bucket"), "bucket", "left_semi"), "buckets")
    near = stored(texts.join(shared.select("id").distinct(), "id", "left_semi").select("id", "n", "signature"), "near")
    sets = narrow.join(near.select("id", "n"), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_sets(size), f"id {kind}, shingles binary")
    sets = stored(sets.join(near.select("id", "n"), "id"), "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        possible = _both(ordered, near, "signature").filter(100 * F.least("n_one", "n_two") >= percent * F.greatest("n_one", "n_two"))
        likely = possible.select("src", "dst", "one", "two").mapInArrow(_likely(percent / 100), f"src {kind}, dst {kind}")
        return _both(likely, sets, "shingles").select("src", "dst", "one", "two").mapInArrow(_confirmed(percent), f"src {kind}, dst {kind}")

    # One centre for each bucket.
    centres = shared.groupBy("bucket").agg(F.min_by("id", F.xxhash64("id")).alias("dst"))
    links = stored(linked(shared.join(centres, "bucket").filter("id != dst").select(F.col("id").alias("src"), "dst")), "links")
    placed = shared.join(connected_components(links, near.select(F.col("id").alias("node"))).withColumnRenamed("node", "id"), "id")
    open_ = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    placed = stored(placed.join(open_.select("bucket", "n"), "bucket"), "open")

    # What is still apart in a small bucket, as pairs.
    few = placed.filter(F.col("n") <= SMALL)
    other = few.select("bucket", F.col("id").alias("dst"), F.col("component").alias("there"))
    pairs = few.select("bucket", F.col("id").alias("src"), "component").join(other, "bucket").filter("component < there")
    # And in a large one: each part of it with itself and with every other part.
    parts = F.ceil(F.col("n") / BLOCK)
    many = placed.filter(F.col("n") > SMALL).withColumn("part", F.pmod(F.xxhash64("id"), parts))
    many = many.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    many = many.withColumns({"one": F.least("part", "with"), "two": F.greatest("part", "with")})
    many = many.join(near.select("id", "signature"), "id").join(sets.select("id", "shingles"), "id")
    between = many.groupBy("bucket", "one", "two").applyInArrow(_between(percent / 100, percent), f"src {kind}, dst {kind}")
    links = links.unionByName(linked(pairs.select("src", "dst"))).unionByName(between)
    groups = stored(connected_components(links), "groups")

    groups = groups.filter("component != node").select(F.col("node").alias("head"), "component")
    named = heads.join(groups, "head", "left").select("d1", "d2", F.coalesce("component", "head").alias("component"))
    out = sketches.select("id", "n", "d1", "d2").join(named, ["d1", "d2"], "left")
    group = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), group.alias("component_id"), F.coalesce(F.col("id") == group, F.lit(False)).alias("kept"))


def without_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns
    kept.  Rows get a written number first, so ids may be missing or repeat."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct(*[docs[c] for c in docs.columns]).alias("row")), "numbered")
    found = near_duplicates(rows.select("row_number", F.col("row")[text_col].alias("text")), "row_number")
    return rows.join(found.filter("kept").select("row_number"), "row_number", "left_semi").select("row.*")
