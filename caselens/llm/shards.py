"""Sharding by a k-d tree over document metadata.

The tree splits the corpus along the dimension in which a node's documents
spread most, at the median weighted by bytes, until a leaf holds the bytes a
shard should have.  Documents that agree in that dimension are told apart by
text, then by id, so even one huge source splits evenly, and equal texts stay
together where the median allows it.

Medians are found over the whole table by histograms: bytes per slice of the
node's key, then finer slices of the one that holds the median.  Only the
cuts, at most one for each shard, come to the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.session import stored

# A key is 16 bits each of the dimension, the text and the id.
PART_BITS, KEY_BITS, STEP_BITS = 16, 48, 12
# A median is exact enough when what is left to split is below this share of the node.
EXACT = 0.0002
# Rows of a shard are numbered in so many groups.
GROUPS = 1024


class Cut(NamedTuple):
    node: int
    dimension: int
    key: int


class Tree(NamedTuple):
    levels: list[list[Cut]]
    shard_of: dict[int, int]
    dimensions: list[Column]
    """Of a document, each from 0 to 65535."""


def byte_size(text_col: str) -> Column:
    """UTF-8 bytes and one for the document itself."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")


def _scaled(column: Column, low: float, high: float) -> Column:
    return F.floor(65535 * (column - low) / max(high - low, 1e-9)).cast("long")


def _hash16(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - PART_BITS)


def _keys(dimensions: list[Column], id_col: str, text_col: str) -> Column:
    tail = _hash16(F.col(text_col)) * F.lit(1 << PART_BITS) + _hash16(F.col(id_col), F.lit(1))
    return F.array(*[d * F.lit(1 << 2 * PART_BITS) + tail for d in dimensions])


def _placed(rows: DataFrame, levels: list[list[Cut]]) -> DataFrame:
    """Add the node that each row (with ``_keys``) reaches."""
    spark, rows = rows.sparkSession, rows.withColumn("_node", F.lit(1).cast("long"))
    for cuts in levels:
        table = F.broadcast(spark.createDataFrame(cuts, "_at long, _dimension int, _cut long"))  # a row for each shard at most
        right = (F.get("_keys", F.col("_dimension")) > F.col("_cut")).cast("long")
        rows = rows.join(table, rows["_node"] == table["_at"], "left").withColumn("_node", F.when(F.col("_at").isNull(), F.col("_node")).otherwise(F.col("_node") * 2 + right))
        rows = rows.drop("_at", "_dimension", "_cut")
    return rows


def _medians(rows: DataFrame, wanted: dict[int, tuple[int, float]]) -> list[Cut]:
    """For each node of ``wanted`` (its dimension, and the share of its bytes
    that goes left) the key where to cut."""
    spark = rows.sparkSession
    ask = F.broadcast(spark.createDataFrame([(n, d) for n, (d, _) in wanted.items()], "_n long, _d int"))
    rows = rows.join(ask, rows["_node"] == ask["_n"]).select(F.col("_n").alias("node"), F.get("_keys", F.col("_d")).alias("key"), "size")
    state = {n: (0, None) for n in wanted}  # first key of the slice, and bytes still to go left
    whole, cuts = {}, []
    for bits in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        at = F.broadcast(spark.createDataFrame([(n, low) for n, (low, _) in state.items()], "n long, low long"))
        inside = rows.join(at, rows.node == at.n).filter((F.col("key") >= F.col("low")) & (F.shiftright(F.col("key") - F.col("low"), bits + STEP_BITS) == 0))
        slices = inside.groupBy("node", F.shiftright("key", bits).alias("slice")).agg(F.sum("size").alias("size"))
        window = Window.partitionBy("node").orderBy("slice")
        slices = slices.select("node", "slice", "size", F.sum("size").over(window).alias("to"), F.sum("size").over(Window.partitionBy("node")).alias("all"))
        if not whole:
            share = F.broadcast(spark.createDataFrame([(n, p, None) for n, (_, p) in wanted.items()], "n long, p double, g double"))
        else:
            share = F.broadcast(spark.createDataFrame([(n, None, g) for n, (_, g) in state.items()], "n long, p double, g double"))
        goal = F.coalesce("g", F.col("p") * F.col("all"))
        met = slices.join(share, slices.node == share.n).filter((F.col("to") >= goal) & (F.col("to") - F.col("size") < goal)).select("node", "slice", "size", "to", "all", goal.alias("goal"))
        for r in met.collect():
            whole.setdefault(r.node, r["all"])
            before = r.to - r.size
            if r.size <= EXACT * whole[r.node] or not bits:
                left = r.goal - before >= r.size / 2
                cuts.append((r.node, wanted[r.node][0], ((r.slice + left) << bits) - 1))
                del state[r.node]
            else:
                state[r.node] = (r.slice << bits, r.goal - before)
        if not state:
            break
    return [Cut(*c) for c in cuts]


def fit_tree(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, id_col: str = "doc_id", text_col: str = "text", categories: tuple[str, ...] = ("source", "lang")) -> Tree:
    """Fit a tree with ``shards`` leaves, or as many as make leaves of about
    ``target_bytes``.  The dimensions are the text's length, on a logarithmic
    scale, and ``categories``, each value at a random place."""
    span = docs.agg(F.min(byte_size(text_col)), F.max(byte_size(text_col)), F.sum(byte_size(text_col))).first()
    low, high, total = span if span[0] else (1, 1, 0)
    shards = shards or max(1, math.ceil(total / target_bytes))
    dimensions = [_scaled(F.log(byte_size(text_col)), math.log(low), math.log(high)), *[_hash16(F.col(c).cast("string")) for c in categories]]
    rows = stored(docs.select(_keys(dimensions, id_col, text_col).alias("_keys"), byte_size(text_col).alias("size")), "points")
    levels, leaves = [], {1: shards}
    while total and any(n > 1 for n in leaves.values()):
        placed = _placed(rows, levels)
        parts = [F.shiftright(F.get("_keys", F.lit(i)), 2 * PART_BITS) for i in range(len(dimensions))]
        spread = placed.groupBy("_node").agg(F.array(*[F.max(p) - F.min(p) for p in parts]).alias("w")).collect()
        wanted = {r._node: (r.w.index(max(r.w)), leaves[r._node] // 2 / leaves[r._node]) for r in spread if leaves[r._node] > 1}
        if not wanted:
            break
        levels.append(_medians(placed, wanted))
        for node in wanted:
            n = leaves.pop(node)
            leaves |= {2 * node: n // 2, 2 * node + 1: n - n // 2}
        leaves = {k: n for k, n in leaves.items() if n == 1 or k in {2 * x + y for x in wanted for y in (0, 1)}}
    # Left to right: a node's place among nodes of different depth is its first descendant's.
    depth = max(leaves).bit_length()
    first = sorted(leaves, key=lambda n: n << depth - n.bit_length())
    return Tree(levels, {n: i for i, n in enumerate(first)}, dimensions)


def with_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, which numbers a shard's rows from
    0 without gaps.  Columns of these names are replaced.  Null texts have the
    size 1; repeated rows each have a slot of their own."""
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("_row"), _keys(tree.dimensions, id_col, text_col).alias("_keys"), F.xxhash64(id_col, F.lit(2)).alias("_order"))
    leaves = F.broadcast(spark.createDataFrame(list(tree.shard_of.items()), "_leaf long, shard int"))
    rows = _placed(rows, tree.levels).drop("_keys").join(leaves, F.col("_node") == F.col("_leaf"))
    rows = rows.select("_row", "_order", "shard", F.pmod("_order", F.lit(GROUPS)).alias("_group"))
    counts = rows.groupBy("shard", "_group").agg(F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("shard").orderBy("_group")) - F.col("_n")).drop("_n")
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_order")) - 1
    return rows.withColumn("_place", place).join(before, ["shard", "_group"]).select("_row.*", "shard", (F.col("_before") + F.col("_place")).alias("slot"))
