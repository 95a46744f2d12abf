"""Near-duplicate judgments by Jaccard similarity of character 5-gram sets.

Exact all-pairs similarity join.  Two sets with Jaccard at least ``t`` differ
in few shingles, at most ``(1 - t) / (1 + t)`` of their sizes' sum.  Shingles
are dealt by hash to more than half as many groups, so in one group at least
the two sets differ in one shingle or none.  Each group has ``PARTS`` parts, and
without the part of that shingle the sets are equal there.  So each text gets a
signature for each group without each of its parts, and joining equal
signatures yields every qualifying pair.  A signature stands for about a dozen
shingles, so texts that only share common phrases rarely meet.  Candidates are
then checked exactly, on the shingles themselves.

Texts with identical shingle sets are collapsed to one representative first,
so a text copied many times costs one row in the join; its copies are added
back at the end (as pairs of similarity 1, and as members of the same
cluster).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.text import main_text
from caselens.operators.graph import connected_components
from caselens.session import stored

SHINGLE = 5
THRESHOLD = 0.9
PARTS = 4
# Bits of the sketch that rules out most candidates before their texts are read.
SKETCH = 1024
# Sets are compared inside classes of sizes, each this much above the one before.
STEP = 1.2


def shingles(text: Column, k: int = SHINGLE) -> Column:
    """The distinct k-character substrings of a text.  The lookahead captures
    the next k characters and the dot then moves on by one whole character,
    so one linear pass finds them all, also beyond the basic plane (a substring
    per position would rescan the UTF-8 text each time)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{k}}}))."), 1))


def _representatives(corpus: DataFrame, k: int = SHINGLE) -> tuple[DataFrame, DataFrame]:
    """Collapse identical texts: ``reps(id, rep, text, hashes, n)``, with a
    number for each text and the hashes of its ``n`` shingles, and ``members(source_file, rep)``,
    where ``rep`` is the smallest file name with that text.  Texts shorter
    than k are left out.  Distinct texts that happen to share a shingle set
    stay apart and are found as a pair of similarity 1."""
    texts = corpus.select("source_file", main_text("text").alias("text")).filter(F.length("text") >= k)
    texts = texts.withColumn("digest", F.sha2("text", 256))
    one = texts.groupBy("digest").agg(F.min(F.struct("source_file", "text")).alias("_r"))
    one = one.select("digest", F.col("_r.source_file").alias("rep"), F.col("_r.text").alias("text"))
    # Few bytes of text are much work, so they are dealt to all tasks.
    tasks = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = one.repartition(tasks, "rep").withColumn("hashes", F.transform(shingles(F.col("text"), k), lambda x: F.xxhash64(x)))
    reps = stored(hashed.withColumn("n", F.size("hashes")).withColumn("id", F.monotonically_increasing_id()), "texts")
    members = texts.select("source_file", "digest").join(reps.select("digest", "rep"), "digest").drop("digest")
    return reps.drop("digest"), members


def _signatures(t: float):
    """The signatures of each text, in the class of its size and in the next
    one, if that has sets similar to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ids, sizes = batch.column("hashes"), batch.column("id").to_numpy(), batch.column("n").to_numpy()
            every = hashes.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(sizes)
            own = np.floor(np.log(sizes) / np.log(STEP) + 1e-9).astype(np.int64)
            found = []
            for id_, n, end, first in zip(ids, sizes, ends, own):
                mine = every[end - n : end]
                for level in (first, first + 1):
                    if level > first and n < t * STEP**level * (1 - 1e-6):
                        continue
                    differ = int((1 - t) / (1 + t) * 2 * STEP ** (level + 1) + 1e-6)
                    shape = differ // 2 + 1, PARTS
                    part = ((mine >> np.uint64(33)) % np.uint64(shape[0] * PARTS)).astype(np.int64)
                    # Sums of hashes, in two halves that floats hold exactly.
                    low, high = (np.bincount(part, half.astype(float), shape[0] * PARTS).astype(np.uint64) for half in (mine & np.uint64(0xFFFFFFFF), mine >> np.uint64(32)))
                    sums = ((high << np.uint64(32)) + low).reshape(shape)
                    rest = (sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums).ravel()
                    place = np.arange(len(rest), dtype=np.uint64) + np.uint64(int(level) << 32)
                    key = (rest ^ place * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                    found.append((key, np.full(len(key), id_), np.full(len(key), n, np.int32)))
                if found and (len(found) >= 500 or end == ends[-1]):
                    yield pa.record_batch([np.concatenate(x) for x in zip(*found)], ["key", "id", "n"])
                    found = []

    return run


def _candidate_pairs(reps: DataFrame, t: float) -> DataFrame:
    """``(id_a, id_b)`` of texts with an equal signature, the smaller id first."""
    keys = reps.select("id", "n", "hashes").mapInArrow(_signatures(t), "key long, id long, n int")
    keys = stored(keys, "signatures")
    a, b = (keys.select("key", F.col("id").alias(f"id_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    # Length filter: J(A, B) <= min(|A|, |B|) / max(|A|, |B|).
    long_enough = F.least("n_a", "n_b") >= F.lit(t) * F.greatest("n_a", "n_b") - F.lit(1e-9)
    return a.join(b, "key").filter((F.col("id_a") < F.col("id_b")) & long_enough).select("id_a", "id_b").distinct()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each of ``SKETCH`` hash values, whether an odd number of shingles has it."""
    for batch in batches:
        owner = np.repeat(np.arange(batch.num_rows), batch.column("n").to_numpy())
        place = batch.column("hashes").flatten().to_numpy() & (SKETCH - 1)
        odd = np.bincount(owner * SKETCH + place, minlength=batch.num_rows * SKETCH) & 1
        words = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(batch.num_rows, SKETCH // 64)
        yield pa.record_batch({"id": batch.column("id"), "n": batch.column("n"), "sketch": pa.array(list(words), pa.list_(pa.int64()))})


def _close_pairs(cands: DataFrame, reps: DataFrame, t: float) -> DataFrame:
    """The candidates whose sketches allow a Jaccard of ``t``.  Each bit in which
    two sketches differ stands for at least one shingle that only one text has."""
    sketches = stored(reps.select("id", "n", "hashes").mapInArrow(_sketches, "id long, n int, sketch array<long>"), "shingle-sketches")
    a, b = (sketches.select(*[F.col(c).alias(f"{c}_{x}") for c in sketches.columns]) for x in "ab")
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    allowed = F.lit((1 - t) / (1 + t)) * (F.col("n_a") + F.col("n_b")) + F.lit(1e-6)
    return cands.join(a, "id_a").join(b, "id_b").filter(differ <= allowed).select("id_a", "id_b")


def similar_representatives(reps: DataFrame, t: float = THRESHOLD) -> DataFrame:
    """``(rep_a, rep_b, similarity)`` for representative pairs with exact
    Jaccard similarity at least ``t``."""
    cands = _close_pairs(_candidate_pairs(reps, t), reps, t)
    a, b = (reps.select(*[F.col(c).alias(f"{c}_{x}") for c in ("id", "rep", "text", "n")]) for x in "ab")
    both = F.size(F.array_intersect(shingles(F.col("text_a")), shingles(F.col("text_b"))))
    joined = cands.join(a, "id_a").join(b, "id_b").select("rep_a", "rep_b", "n_a", "n_b", both.alias("both"))
    sim = F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))
    return joined.select("rep_a", "rep_b", sim.alias("similarity")).filter(F.col("similarity") >= t)


def near_duplicate_pairs(corpus: DataFrame, t: float = THRESHOLD) -> DataFrame:
    """``(file_a, file_b, similarity)``, file_a < file_b, for every pair of
    texts whose 5-gram Jaccard similarity is at least ``t``."""
    reps, members = _representatives(corpus)
    rep_pairs = similar_representatives(reps, t)
    ma = members.select(F.col("source_file").alias("fa"), F.col("rep").alias("rep_a"))
    mb = members.select(F.col("source_file").alias("fb"), F.col("rep").alias("rep_b"))
    across = rep_pairs.join(ma, "rep_a").join(mb, "rep_b").select("fa", "fb", "similarity")
    # Copies of one text: every pair among them has similarity 1.
    within = ma.join(mb, F.col("rep_a") == F.col("rep_b")).filter(F.col("fa") < F.col("fb")).select(
        "fa", "fb", F.lit(1.0).alias("similarity")
    )
    both = across.unionByName(within)
    return both.select(
        F.least("fa", "fb").alias("file_a"), F.greatest("fa", "fb").alias("file_b"), "similarity"
    )


def near_duplicate_clusters(corpus: DataFrame, t: float = THRESHOLD) -> DataFrame:
    """``(source_file, cluster_id, cluster_size)`` for texts in a cluster of
    two or more: connected components of the similarity >= ``t`` graph.
    Copies join their representative's cluster without forming pairs."""
    reps, members = _representatives(corpus)
    edges = similar_representatives(reps, t).select(F.col("rep_a").alias("src"), F.col("rep_b").alias("dst"))
    comp = connected_components(edges, reps.select(F.col("rep").alias("node")))
    files = members.join(comp, members.rep == comp.node).select("source_file", "component")
    sized = files.groupBy("component").agg(
        F.min("source_file").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        files.join(sized, "component")
        .filter(F.col("cluster_size") >= 2)
        .select("source_file", "cluster_id", "cluster_size")
    )

