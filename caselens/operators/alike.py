"""The most similar judgments by wording.

A text's terms are its pairs of neighbouring Chinese characters, and rare terms
weigh more.  Comparing all texts with each other is out of reach for a large
collection, so the search has three steps:

1. Each text gets a sketch: its weighted terms added up, with random signs, in
   ``WIDTH`` numbers.  Inner products of sketches come near the similarities.
   Sketches are larger than the terms, so tasks make them where they need them.
2. Sketches are clustered into cells of about ``CELL`` texts, and a text looks
   for others in the ``PROBES`` cells nearest to it.  A small collection is one
   cell, so there every text is compared with every other.
3. In a cell, texts meet in blocks.  Only the members of a block bring weights, as
   shared terms weigh the same on both sides.  Matrix products of sketches choose the
   ``CHECKED`` most promising texts of each block, and their similarity is
   then computed from the terms themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions.text import main_text
from caselens.session import stored

WIDTH = 512
CELL, BLOCK = 4000, 4000
# So many texts look for others in a block at once, and so many of these are compared in one product.
ASKING, SLICE = 16_000, 1000
# The texts whose terms are weighed together: two to this power.
BUNDLE = 12
PROBES = 8
CHECKED = 12
# The cells are learned from about so many texts for each cell, and there are no more cells than this.
SAMPLE, MOST_CELLS = 32, 4096
FIRST, LAST = 0x4E00, 0x9FFF
WEIGHTED = "source_file string, terms array<int>, weights array<double>, norm double"


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text, two characters in the 32 bits of one number."""
    for batch in batches:
        sets = []
        for text in batch.column("text").to_pylist():
            code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            inside = (code >= FIRST) & (code <= LAST)
            found = np.unique((code[:-1] << 16 | code[1:])[inside[:-1] & inside[1:]])
            sets.append(found.astype(np.uint32).view(np.int32))
        yield pa.record_batch({"source_file": batch.column("source_file"), "terms": pa.array(sets, pa.list_(pa.int32()))})


def _flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and how many each list has."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def _found(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``terms`` stand in the ordered ``known``, and whether they do."""
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    return place, known[place] == terms


def _weighed(sets: pa.Table, weights: pa.Table) -> pa.Table:
    """The texts of one bundle with the weights of their terms; terms that have
    none are left out, and so are texts without others."""
    if not (sets.num_rows and weights.num_rows):
        return pa.table([[], [], [], []], pa.schema([("source_file", pa.string()), ("terms", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64())), ("norm", pa.float64())]))
    weights = weights.sort_by("term")
    terms, lengths = _flat(sets["terms"])
    place, known = _found(weights["term"].to_numpy(), terms)
    owner, terms, weight = np.repeat(np.arange(len(lengths)), lengths)[known], terms[known], weights["weight"].to_numpy()[place[known]]
    ends = pa.array(np.searchsorted(owner, np.arange(len(lengths) + 1)), pa.int32())
    norm = np.sqrt(np.bincount(owner, weight * weight, len(lengths)))
    out = pa.table({"source_file": sets["source_file"], "terms": pa.ListArray.from_arrays(ends, terms), "weights": pa.ListArray.from_arrays(ends, weight), "norm": norm})
    return out.filter(pa.array(norm > 0))


def _sketches(terms: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """One row for each text, of length 1; ``owner`` says whose a term is."""
    mixed = terms.view(np.uint32).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    place = owner * WIDTH + (mixed >> np.uint64(40)).astype(np.int64) % WIDTH
    sketch = np.bincount(place, np.where(mixed >> np.uint64(63), weights, -weights), texts * WIDTH).reshape(-1, WIDTH)
    return (sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _sketched(rows: pa.RecordBatch) -> np.ndarray:
    terms, lengths = _flat(rows.column("terms"))
    return _sketches(terms, _flat(rows.column("weights"))[0], np.repeat(np.arange(len(lengths)), lengths), len(lengths))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"sketch": pa.array([x.tobytes() for x in _sketched(batch)], pa.binary())})


def _centres(sample: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Spherical k-means; a centre that loses all its texts stays where it is."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:cells]]
    for _ in range(steps if cells > 1 else 0):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        found, start = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[found] = np.add.reduceat(sample[order], start, axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _placed(centres: np.ndarray):
    """Add the nearest cells of each text, the nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                near = np.argsort(-(_sketched(batch) @ centres.T), axis=1)[:, :PROBES]
                yield pa.record_batch([*batch.columns, pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return run


def _best(count: int):
    """The best matches among the members of one block for each text that
    looks for them there."""

    def matches(asking: pa.Table, members: pa.Table) -> Iterator[tuple[str, str, float]]:
        files, norms = members["source_file"].to_pylist(), members["norm"].to_numpy()
        terms, lengths = _flat(members["terms"])
        weights = _flat(members["weights"])[0]
        theirs = _sketches(terms, weights, np.repeat(np.arange(len(files)), lengths), len(files)).T
        known, first, places = np.unique(terms, return_index=True, return_inverse=True)
        weights, places = weights[first], np.split(places, np.cumsum(lengths)[:-1])
        checked = min(CHECKED + 1, len(files))  # one may be the text itself
        squares = np.zeros(len(known))  # of the weights of one text's terms
        for at in range(0, asking.num_rows, SLICE):
            part = asking.slice(at, SLICE)
            terms, own = _flat(part["terms"])
            place, shared = _found(known, terms)
            owner, place = np.repeat(np.arange(len(own)), own)[shared], place[shared]
            near = _sketches(known[place], weights[place], owner, len(own)) @ theirs
            chosen = np.argpartition(-near, checked - 1, axis=1)[:, :checked]
            ends = np.searchsorted(owner, np.arange(1, len(own)))
            for file, norm, mine, others in zip(part["source_file"].to_pylist(), part["norm"].to_pylist(), np.split(place, ends), chosen):
                squares[mine] = weights[mine] ** 2
                sums = np.add.reduceat(squares[np.concatenate([places[j] for j in others])], np.cumsum([0, *lengths[others[:-1]]]))
                squares[mine] = 0
                found = [(x, files[j]) for x, j in zip((sums / (norm * norms[others])).tolist(), others) if x > 0 and files[j] != file]
                yield from ((file, other, x) for x, other in sorted(found, key=lambda f: (-f[0], f[1]))[:count])

    def run(asking: pa.Table, members: pa.Table) -> pa.Table:
        columns = list(zip(*matches(asking, members))) if asking.num_rows and members.num_rows else []
        columns = columns or [[], [], []]
        return pa.table({"source_file": pa.array(columns[0], pa.string()), "similar_file": pa.array(columns[1], pa.string()), "similarity": pa.array(columns[2], pa.float64())})

    return run


def weighted_terms(corpus: DataFrame) -> DataFrame:
    """``source_file``, its distinct ``terms``, their ``weights`` and the ``norm``
    of these, for texts with a term that not all of them have.  The weight of a
    term is the logarithm of all texts to those that contain it.

    Texts that are stored together form a bundle, and only the distinct terms of
    a bundle are shuffled to be counted and weighed."""
    sets = corpus.select("source_file", main_text("text").alias("text")).mapInArrow(_term_sets, "source_file string, terms array<int>")
    sets = stored(sets.filter("size(terms) > 0").withColumn("bundle", F.shiftright(F.monotonically_increasing_id(), BUNDLE)), "term-sets")
    each = sets.select("bundle", F.explode("terms").alias("term")).groupBy("bundle", "term").agg(F.count("*").alias("n"))
    weight = F.log(F.lit(float(max(sets.count(), 1))) / F.sum("n").over(Window.partitionBy("term")))
    weights = each.select("bundle", "term", weight.alias("weight")).filter("weight > 0")
    return sets.groupBy("bundle").cogroup(weights.groupBy("bundle")).applyInArrow(_weighed, WEIGHTED)


def similar_cases(corpus: DataFrame, count: int = 5) -> DataFrame:
    """Up to ``count`` of the most similar other texts for each text of
    ``corpus``: ``source_file``, ``similar_file`` and ``similarity``, the cosine
    of their weighted terms, exact for each pair.  The choice of pairs comes
    near the best.  Texts without a telling term have no rows."""
    rows = stored(weighted_terms(corpus), "weighted-terms")
    size = rows.count()
    cells = min(size // CELL + 1, MOST_CELLS)
    centres = np.zeros((1, WIDTH), np.float32)
    if cells > 1:
        sample = rows.filter(F.pmod(F.xxhash64("source_file"), F.lit(size)) < SAMPLE * cells).mapInArrow(_sample, "sketch binary").toArrow()
        centres = _centres(np.frombuffer(b"".join(sample["sketch"].to_pylist()), np.float32).reshape(-1, WIDTH), cells)
    placed = stored(rows.mapInArrow(_placed(centres), WEIGHTED + ", cells array<int>"), "cells")
    # The members of a cell are dealt to blocks, and those who look into it to parts; each part meets each block.
    held = placed.withColumn("cell", F.col("cells")[0])
    asking = placed.withColumn("cell", F.explode("cells"))
    number = lambda table, name, most: table.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    # One row for each cell.
    dealt = F.broadcast(stored(number(asking, "parts", ASKING).join(number(held, "blocks", BLOCK), "cell"), "cell-sizes"))
    share = lambda name: F.pmod(F.xxhash64("source_file"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    members = held.join(dealt, "cell").withColumn("block", share("blocks")).withColumn("part", every("parts"))
    asking = asking.join(dealt, "cell").withColumn("part", share("parts")).withColumn("block", every("blocks"))
    keys = ["cell", "block", "part"]
    # Both sides come from one table, so one gets new columns.
    members = members.select(*[F.col(c).alias(c) for c in (*keys, "source_file", "terms", "weights", "norm")])
    found = asking.select(*keys, "source_file", "terms", "norm").groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(
        _best(count), "source_file string, similar_file string, similarity double")
    order = Window.partitionBy("source_file").orderBy(F.desc("similarity"), "similar_file")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count).drop("place")
