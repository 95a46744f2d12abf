"""Benchmark decontamination with suffix arrays over the training text.

Each task turns its documents, some megabytes at a time, into one sequence of
word hashes and sorts all suffixes of it: a suffix array of that shard.  Every
suffix of every benchmark item is then looked up by binary search, which gives
its longest verbatim match and, for windows of ``WINDOW`` words, all places
where it occurs.  No document leaves its task, so nothing is shuffled.

The benchmark goes to the tasks in blocks of at most ``BLOCK_WORDS`` words,
one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.llm.words import ALPHANUMERIC, Words, pieces, split_words

WINDOW = 13
# 16 MB of hashes.
BLOCK_WORDS = 2_000_000
# Text bytes of one suffix array.
SHARD_BYTES = 4 << 20


class Suffixes(NamedTuple):
    """All suffixes of the items in a block of the benchmark: ``words`` is the
    items' word hashes, each item followed by a 0; suffix i begins at
    ``start[i]``, has ``length[i]`` words and belongs to ``item[i]``."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    place: np.ndarray
    """The number of the suffix's first word in its item."""
    needed: np.ndarray
    """Words that must match: ``WINDOW``, all words of a shorter item, or 0
    for a suffix that is shorter than its item's window."""


def suffixes(texts: list[str], window: int = WINDOW) -> Suffixes:
    found = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    count = np.diff(found.bound)
    owner = found.owner()
    place = np.arange(len(owner)) + owner
    words = np.zeros(len(owner) + len(texts) + 1, np.uint64)
    words[place] = found.hash
    length = found.bound[1:][owner] - np.arange(len(owner))
    needed = np.minimum(window, count)[owner]
    return Suffixes(words, place, length, owner, count[owner] - length, np.where(length >= needed, needed, 0))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes in the order of their first ``depth`` words
    or more, by doubling: once suffixes are ranked by k words, the rank k
    words further on ranks them by 2k.  Only suffixes that share their rank
    with others are sorted again."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = words[order][1:] != words[order][:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    k = 1
    while k < depth:
        # Places in the order whose suffix is not alone in its rank.
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        at = order[open_]
        further = np.where(at + k < n, rank[np.minimum(at + k, n - 1)], -1)
        by = np.lexsort((further, rank[at]))
        at, further, old = at[by], further[by], rank[at][by]
        order[open_] = at
        split = np.ones(len(at), bool)
        split[1:] = (old[1:] != old[:-1]) | (further[1:] != further[:-1])
        new[open_] = split
        rank[at] = np.maximum.accumulate(np.where(split, open_, 0))
        k *= 2
    return order


def _shared(words: np.ndarray, at: np.ndarray, query: np.ndarray, begin: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many first words the suffixes at ``at`` share with the queries."""
    shared = np.zeros(len(at), np.int64)
    alive = np.flatnonzero(most > 0)
    while len(alive):
        i, j = at[alive] + shared[alive], begin[alive] + shared[alive]
        same = (i < len(words)) & (words[np.minimum(i, len(words) - 1)] == query[j])
        alive = alive[same]
        shared[alive] += 1
        alive = alive[shared[alive] < most[alive]]
    return shared


def search(words: np.ndarray, order: np.ndarray, query: np.ndarray, begin: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """For each query of ``length`` words, the first place in the suffix array
    whose suffix is not less than it, or with ``after`` is beyond all that
    begin with it."""
    low, high = np.zeros(len(begin), np.int64), np.full(len(begin), len(order), np.int64)
    while True:
        alive = np.flatnonzero(low < high)
        if not len(alive):
            return low
        mid = (low[alive] + high[alive]) // 2
        at = order[mid]
        shared = _shared(words, at, query, begin[alive], length[alive])
        whole = shared == length[alive]
        i, j = at + shared, begin[alive] + shared
        text = np.where(i < len(words), words[np.minimum(i, len(words) - 1)], 0)
        ended = i >= len(words)
        less = np.where(whole, after, ended | (text < query[np.minimum(j, len(query) - 1)]))
        low[alive] = np.where(less, mid + 1, low[alive])
        high[alive] = np.where(less, high[alive], mid)


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` up to its ``end``, one range after another."""
    count = end - begin
    return np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())


def _begun(words: np.ndarray, order: np.ndarray, wanted: Suffixes, suffix: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Benchmark suffixes with the places where a match with them begins.

    ``low`` and ``high`` bound each suffix's range in the suffix array.  Where
    the words before agree too, the place belongs to the match of the suffix
    before.  So each range is sorted by the word before, and those places are
    left out as a whole: repetitive texts give as many matches as they have
    words, not one for each pair of places."""
    if not len(suffix):
        return suffix, suffix
    spans, span = np.unique(low * (len(order) + 1) + high, return_inverse=True)
    begin, end = np.divmod(spans, len(order) + 1)
    owner, at = np.repeat(np.arange(len(spans)), end - begin), order[_ranges(begin, end)]
    values, before = np.unique(words[at - 1], return_inverse=True)
    key = owner * (len(values) + 1) + before
    by = np.argsort(key, kind="stable")
    at, key = at[by], key[by]
    ours = wanted.words[wanted.start[suffix] - 1]
    place = np.minimum(np.searchsorted(values, ours), len(values) - 1)
    # The first word of an item has none before it.
    place = np.where((wanted.place[suffix] > 0) & (values[place] == ours), place, len(values))
    first, last = np.searchsorted(key, span * (len(values) + 1)), np.searchsorted(key, (span + 1) * (len(values) + 1))
    left, right = (np.searchsorted(key, span * (len(values) + 1) + place, side) for side in ("left", "right"))
    return np.concatenate((np.repeat(suffix, left - first), np.repeat(suffix, last - right))), at[np.concatenate((_ranges(first, left), _ranges(right, last)))]


def _matches(found: Words, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Longest matches of benchmark items in one shard: text number, first word in
    that text, suffix number, and words in common."""
    owner = found.owner()
    place = np.arange(len(owner)) + owner
    # A 0 after each text keeps matches inside it.
    words = np.zeros(len(owner) + len(found.bound), np.uint64)
    words[place] = found.hash
    order = suffix_array(words, int(wanted.needed.max()))
    use = np.flatnonzero(wanted.needed)
    low = search(words, order, wanted.words, wanted.start[use], wanted.needed[use], False)
    high = search(words, order, wanted.words, wanted.start[use], wanted.needed[use], True)
    some = high > low
    suffix, at = _begun(words, order, wanted, use[some], low[some], high[some])
    common = _shared(words, at, wanted.words, wanted.start[suffix], wanted.length[suffix])
    text = np.searchsorted(found.bound + np.arange(len(found.bound)), at, side="right") - 1
    return text, at - found.bound[text] - text, suffix, common


def _found(block, number: int, last: bool):
    """Add a column with the matches of one block of the benchmark; the last
    block's pass counts the words and leaves the text behind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, wanted = block.value
        for part in pieces(batches, limit=SHARD_BYTES):
            found = split_words(part.column("text"), ALPHANUMERIC)
            text = first = suffix = common = np.zeros(0, np.int64)
            if len(found.hash) and len(wanted.start):
                text, first, suffix, common = _matches(found, wanted)
                by = np.lexsort((first, wanted.item[suffix], text))
                text, first, suffix, common = text[by], first[by], suffix[by], common[by]
            match = pa.StructArray.from_arrays(
                [pa.array(first), pa.array(common), items.take(pa.array(wanted.item[suffix])), pa.array(wanted.place[suffix])],
                ["start", "length", "item", "item_start"])
            bound = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=part.num_rows))))
            out = {name: part.column(name) for name in part.schema.names if name != "text"}
            out |= {"n_words": pa.array(np.diff(found.bound))} if last else {"text": part.column("text")}
            yield pa.record_batch(out | {f"found_{number}": pa.ListArray.from_arrays(bound.astype(np.int32), match)})

    return run


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[pa.Array, list[str]]]:
    """The benchmark's items in blocks of at most ``BLOCK_WORDS`` words (or
    one longer item), read one partition at a time."""
    ids, texts, size = [], [], 0
    kind = pa.int64() if benchmark.schema[id_col].dataType.simpleString() in ("bigint", "int") else pa.string()
    rows = benchmark.select(F.col(id_col), F.col(text_col)).dropna(subset=[text_col])
    for key, text in rows.toLocalIterator():
        words = len(text) // 2 + 1
        if ids and size + words > BLOCK_WORDS:
            yield pa.array(ids, kind), texts
            ids, texts, size = [], [], 0
        ids.append(key)
        texts.append(text)
        size += words
    yield pa.array(ids, kind), texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Verbatim matches of benchmark items in ``docs``, at least 13 words long
    (or a whole shorter item).  Words are runs of letters, digits and
    characters beyond ASCII, A-Z lower-cased.

    One row per document: ``id_col``, ``n_words``, ``n_hit`` (its words inside
    any match), ``items`` (the matched items' ids, distinct and sorted) and
    ``matches``, an array of (start, length, item, item_start) in words.
    Matches are as long as the texts agree.  Null and empty texts have no
    words, an item without words matches nothing, one without an id counts
    in ``n_hit`` only, and repeated rows are reported one by one."""
    spark = docs.sparkSession
    if benchmark.schema[item_col].dataType == T.IntegerType():
        benchmark = benchmark.withColumn(item_col, F.col(item_col).cast("long"))
    match = T.StructType().add("start", "long").add("length", "long").add("item", benchmark.schema[item_col].dataType).add("item_start", "long")
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks, fields, number = _blocks(benchmark, item_col, item_text_col), T.StructType().add("id", docs.schema[id_col].dataType), 0
    block = next(blocks)
    while block:
        items, texts = block
        block = next(blocks, None)
        column = f"found_{number}", T.ArrayType(match)
        shared = spark.sparkContext.broadcast((items, suffixes(texts)))
        given = T.StructType([*fields.fields]).add(*(("text", "string") if block else ("n_words", "long"))).add(*column)
        out = out.mapInArrow(_found(shared, number, not block), given)
        fields, number = fields.add(*column), number + 1
    out = out.select("id", "n_words", F.array_sort(F.concat(*[f"found_{k}" for k in range(number)])).alias("matches"))
    # Words covered: each match adds what lies beyond the end of those before it.
    covered = F.aggregate("matches", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), lambda a, m: F.struct(
        F.greatest(a["end"], m["start"] + m["length"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0).cast("long"), m["start"] + m["length"] - F.greatest(a["end"], m["start"]))).alias("n")), lambda a: a["n"])
    return out.select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item"])))).alias("items"), "matches")


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """True if matches cover at least a twentieth of a document's words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents, all columns kept.  Whole
    rows go through the search, so ids may be missing or repeat."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return benchmark_matches(rows, benchmark, "row").filter(~contaminated()).select("row.*")
