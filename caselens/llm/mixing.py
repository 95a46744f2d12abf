"""Mixing sources to target weights.

Every source gets a share of all words by its weight, but no more than ``CAP``
times its own.  A source is a fixed random order of its documents, cut into
``BLOCKS`` blocks; its target is met by whole passes over that order and part
of another, down to one document.

The blocks a source owes are dealt out among the output shards by a splitting
tree: at each node a multivariate hypergeometric draw decides how many blocks
of each source go left, so the quotas stay exact and each shard is a random
sample of the whole mix.  A shard then takes the next blocks of each source's
order, which makes the draws disjoint, and is shuffled for itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.session import stored

WEIGHTS = (5, 2, 1)
CAP = 3
BLOCK_BITS = 10
BLOCKS = 1 << BLOCK_BITS
# Least number of shards, and the words after which ``mixed`` makes another one.
SHARDS, SHARD_WORDS = 64, 50_000_000
# Documents added to a source, each the one that comes closest to its target.
FILLERS = 3
# Up to this many bytes the plan of all sources is sent to every executor.
SENT_BYTES = 32 << 20


class Mixture(NamedTuple):
    plan: DataFrame
    """A row for each source: ``source``, ``source_size``, ``target``,
    ``passes`` (whole ones), ``until`` (the place in the order up to which one
    more follows) and ``shards`` (of each block of each pass)."""
    sent: bool


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> list[float]:
    """Shares of the total by repeating ``weights``; what would exceed
    ``cap`` times a source's size is shared among the others by weight."""
    out, left = [0.0] * len(sizes), float(sum(sizes))
    open_ = dict(enumerate(weights[i % len(weights)] for i in range(len(sizes))))
    while open_:
        unit = left / sum(open_.values())
        full = [i for i, w in open_.items() if w * unit >= cap * sizes[i]]
        if not full:
            return [w * unit if (w := open_.get(i)) else x for i, x in enumerate(out)]
        for i in full:
            out[i] = float(cap * sizes[i])
            left -= out[i]
            del open_[i]
    return out


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows)."""
    rng, out = np.random.default_rng(seed), np.zeros((shards, len(quotas)), np.int64)

    def deal(first: int, last: int, have: np.ndarray) -> None:
        if last - first == 1:
            out[first] = have
            return
        middle = (first + last) // 2
        n = int(have.sum()) * (middle - first) // (last - first)
        left = rng.multivariate_hypergeometric(have, n, method="marginals") if n else np.zeros_like(have)
        deal(first, middle, left)
        deal(middle, last, have - left)

    deal(0, shards, quotas)
    return out


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _order(id_col: str, seed: int) -> Column:
    """A document's place in the random order of its source: 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 1)


def _block(order: str | Column) -> Column:
    return F.shiftright(order, 63 - BLOCK_BITS)


def plan_mixture(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP, shards: int = SHARDS, seed: int = 0) -> Mixture:
    """Plan the mix of ``sized`` (columns ``source``, ``size``, ``order``).
    Reads one row for each source on the driver."""
    blocks = stored(sized.groupBy("source", _block("order").alias("block")).agg(F.sum("size").alias("size")), "blocks")
    found = {r.source: r.size for r in blocks.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda x: (x is None, x or ""))
    sizes = [found[x] for x in names]
    wanted = targets(sizes, weights, cap)
    passes = [min(cap, int(t / s + 1e-9)) if s else 0 for t, s in zip(wanted, sizes)]
    rest = [max(0.0, t - p * s) for t, p, s in zip(wanted, passes, sizes)]
    owed = sized.sparkSession.createDataFrame(list(zip(names, sizes, wanted, passes, rest)), "source string, source_size long, target double, passes int, rest double")

    # The block in which the last pass ends, then the document in that block.
    so_far = Window.partitionBy("source").orderBy("block")
    by_block = blocks.withColumn("to", F.sum("size").over(so_far)).join(owed, blocks.source.eqNullSafe(owed.source)).drop(owed.source)
    ends = by_block.filter((F.col("to") > F.col("rest")) & (F.col("to") - F.col("size") <= F.col("rest")))
    ends = ends.select(F.col("source").alias("s"), F.col("block").alias("b"), (F.col("rest") - F.col("to") + F.col("size")).alias("more"))
    last = sized.join(ends, sized.source.eqNullSafe(ends.s) & (_block(sized.order) == ends.b))
    last = last.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("order")))
    taken = last.filter(F.col("upto") <= F.col("more")).groupBy("s").agg(F.max("order").alias("at"), F.max("upto").alias("got")).withColumnRenamed("s", "t")
    begin = F.shiftleft(F.col("b").cast("long"), 63 - BLOCK_BITS) - 1
    cuts = ends.join(taken, F.col("s").eqNullSafe(F.col("t")), "left").select("s", F.coalesce("at", begin).alias("until"), (F.col("more") - F.coalesce("got", F.lit(0))).alias("open"))
    until = {r.s: [r.until, r.open, []] for r in cuts.collect()}
    for _ in range(FILLERS):
        table = sized.sparkSession.createDataFrame([(s, u, o, e) for s, (u, o, e) in until.items()], "s string, until long, open double, extra array<long>")
        fits = sized.join(table, sized.source.eqNullSafe(table.s)).filter((F.col("order") > F.col("until")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("open")) & ~F.array_contains("extra", F.col("order")))
        for r in fits.groupBy("s").agg(F.min(F.struct(F.abs(F.col("open") - F.col("size")).alias("off"), "order", "size")).alias("best")).collect():
            until[r.s][1] -= r.best["size"]
            until[r.s][2].append(r.best.order)

    stops = [until[x][0] if x in until and p < cap else -1 for x, p in zip(names, passes)]
    extra = [until[x][2] if x in until and p < cap else [] for x, p in zip(names, passes)]
    quotas = np.array([p * BLOCKS + (u >> 63 - BLOCK_BITS) + 1 for p, u in zip(passes, stops)], np.int64)
    dealt = split_quotas(quotas, shards, seed) if names else np.zeros((shards, 0), np.int64)
    rows = [(*x, np.repeat(np.arange(shards), dealt[:, i]).tolist()) for i, x in enumerate(zip(names, sizes, wanted, passes, stops, extra))]
    plan = sized.sparkSession.createDataFrame(rows, "source string, source_size long, target double, passes int, until long, extra array<long>, shards array<int>")
    return Mixture(plan, 4 * int(quotas.sum()) <= SENT_BYTES)


def _planned(docs: DataFrame, mixture: Mixture, columns: list[str]) -> DataFrame:
    """``docs`` (with ``_source`` and ``_order``) and its source's plan."""
    plan = mixture.plan.select(F.col("source").alias("_s"), *[F.col(c).alias(f"_{c}") for c in columns])
    return docs.join(F.broadcast(plan) if mixture.sent else plan, docs["_source"].eqNullSafe(plan["_s"])).drop("_s")


def _dealt(cap: int, shards: int) -> Column:
    """The copies that the mix takes of a document, each with its shard."""
    more = (F.col("_order") <= F.col("_until")) | F.array_contains("_extra", F.col("_order"))
    copies, block = F.col("_passes") + more.cast("int"), _block("_order").cast("int")
    # An added document lies beyond the blocks dealt out and goes anywhere.
    shard = lambda k: F.coalesce(F.get("_shards", k * BLOCKS + block), F.pmod("_order", F.lit(shards)).cast("int"))
    return F.transform(F.filter(F.sequence(F.lit(0), F.lit(cap)), lambda k: k < copies), lambda k: F.struct(k.alias("copy"), shard(k).alias("shard")))


def mixed_amounts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, cap: int = CAP, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: ``id_col``, ``size`` in words,
    ``source_size``, ``target`` (its source's), ``taken`` (words) and
    ``shards``, the output shard of each copy that ``mixed`` makes of it.

    Sources are weighed in code point order, null last.  A null text has size
    0.  Rows that repeat an id are taken alike."""
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"), _order(id_col, seed).alias("order"))
    sized = stored(sized, "sizes")
    rows = sized.withColumnsRenamed({"source": "_source", "order": "_order"})
    rows = _planned(rows, plan_mixture(sized, weights, cap, shards, seed), ["source_size", "target", "passes", "until", "extra", "shards"])
    rows = rows.select("id", "size", "_source_size", "_target", F.transform(_dealt(cap, shards), lambda x: x["shard"]).alias("shards"))
    return rows.select(F.col("id").alias(id_col), "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                       (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, cap: int = CAP, shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes
    it, with their columns.  Each of ``shards`` partitions (by default as many
    as the words need) is a random sample of the whole mix in random order."""
    order = _order(id_col, seed)
    sized = stored(docs.select(F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"), order.alias("order")), "sizes")
    shards = shards or max(SHARDS, (sized.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.col(source_col).cast("string").alias("_source"), order.alias("_order"))
    rows = _planned(rows, plan_mixture(sized, weights, cap, shards, seed), ["passes", "until", "extra", "shards"])
    out = rows.select("_row", "_order", F.explode(_dealt(cap, shards)).alias("_at"))
    out = out.repartitionById(shards, F.col("_at.shard")).sortWithinPartitions("_at.shard", F.xxhash64("_order", "_at.copy"))
    return out.select("_row.*")
