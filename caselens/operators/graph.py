"""Connected components of an undirected graph held as an edge table.

Every round has two steps, each an aggregate and a join on the edge table:

* large star: a node points its larger neighbours at the smallest node it
  knows;
* small star: a node points its smaller neighbours, and itself, at the
  smallest of them.

The rounds end when every edge leads straight to the smallest node of its
component, after a number of rounds that grows with the logarithm of the
longest chain.  Each round is written to the shared checkpoint folder and
read back, so plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caselens.session import stored


def _smallest_neighbour(directed: DataFrame) -> DataFrame:
    return directed.groupBy("src").agg(F.min("dst").alias("low"))


def _round(edges: DataFrame) -> DataFrame:
    """One large star and one small star over edges with ``src > dst``."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = _smallest_neighbour(both).select("src", F.least("src", "low").alias("low"))
    larger = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    large = larger.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    low = _smallest_neighbour(large)
    moved = large.join(low, "src").filter(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node, where ``component`` is the
    smallest node id in its component.  ``edges`` has columns ``src`` and
    ``dst``; ``nodes`` (column ``node``) adds isolated nodes.  Loops and
    repeated edges are harmless; edges with a null end are ignored."""
    now = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    seen = None
    while True:
        # Equal counts and equal sums of row hashes: the edges stand still.
        state = Observation()
        total = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        now = stored(now.observe(state, F.count(F.lit(1)).alias("n"), total.alias("total")), "components")
        if state.get == seen or not state.get["n"]:
            break
        seen, now = state.get, _round(now)
    stars = now.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = now.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    every = stars.unionByName(centres)
    if nodes is not None:
        every = every.unionByName(nodes.select("node", F.col("node").alias("component")))
    return every.groupBy("node").agg(F.min("component").alias("component"))


def docket_families(corpus: DataFrame) -> DataFrame:
    """Case families: docket numbers cited together in one text are linked,
    and families are the connected components across all texts, so a first
    instance, its appeal and a retrial citing either end up together.

    One row per docket number in a family of two or more: case_no,
    family_id (the smallest number), family_size and n_texts (texts citing
    any number of the family)."""
    from caselens.functions.text import DOCKET_PATTERN, main_text

    cites = corpus.select(
        "source_file", F.array_distinct(F.regexp_extract_all(main_text("text"), F.lit(DOCKET_PATTERN), 0)).alias("nos")
    ).filter(F.size("nos") > 0)
    mentions = cites.select("source_file", F.explode("nos").alias("case_no"))
    # A star from each text's first number links all its numbers.
    edges = cites.filter(F.size("nos") > 1).select(
        F.col("nos")[0].alias("src"), F.explode(F.slice("nos", 2, 1 << 30)).alias("dst")
    )
    comp = connected_components(edges, mentions.select(F.col("case_no").alias("node")).distinct())
    family = comp.select(F.col("node").alias("case_no"), F.col("component").alias("family_id"))
    sizes = family.groupBy("family_id").agg(F.count("*").alias("family_size")).filter(F.col("family_size") >= 2)
    texts = (
        mentions.join(family, "case_no")
        .select("family_id", "source_file")
        .distinct()
        .groupBy("family_id")
        .agg(F.count("*").alias("n_texts"))
    )
    return family.join(sizes, "family_id").join(texts, "family_id").select(
        "case_no", "family_id", "family_size", "n_texts"
    )
