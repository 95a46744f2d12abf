"""Spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  They are found by blocked Gram matrices:

1. A block holds words of a length and of the next one.  Two near words share
   the front or the back half of the shorter one, so each length is cut into
   blocks of words with a common half, and no near pair is lost.  Blocks of
   more than ``BLOCK`` words are cut into parts that are compared in pairs.
2. In a block, the letter counts of all words form a matrix, and a product of
   it with itself gives the squared distances between them.  One edit changes
   that distance by two at most, so only such pairs go on.
3. These pairs are compared letter by letter.

A word's form is its most frequent near word, if that is much more frequent;
forms are followed to their root by doubling the steps in each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from caselens.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Letters are counted by code point modulo this number; letters that fall
# together can only bring words closer, never apart.
BINS = 64
# Most words of a block, and rows of one matrix product.
BLOCK, TILE = 8192, 256


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``id_col`` and ``word`` for every run of ``letters`` in every text, A-Z
    lower-cased.  A null text has none."""
    return docs.select(id_col, F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(letters), 0)).alias("word"))


def _letter_counts(texts: list[str]) -> np.ndarray:
    code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32) % BINS
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    return np.bincount(owner * BINS + code, minlength=len(texts) * BINS).reshape(-1, BINS).astype(np.float32)


def one_edit(a: str, b: str) -> bool:
    """Whether one replaced character, or one more in ``b``, tells the
    different words apart; ``b`` isn't the shorter one."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _near_in(block: pa.Table) -> Iterator[tuple[int, int]]:
    """Pairs of rows one edit apart; ``block`` holds whole blocks in a row."""
    word, key, half = block["word"].to_pylist(), block["block"].to_numpy(), block["half"].to_numpy()
    part, shorter = block["part"].to_numpy(), block["shorter"].to_numpy()
    apart = block["apart"].to_numpy()
    count = _letter_counts(word)
    square = (count * count).sum(axis=1)
    last = np.searchsorted(key, key, "right")
    for a in range(0, len(word), TILE):
        rows = slice(a, min(a + TILE, len(word)))
        for b in range(a, last[rows].max(), TILE):
            columns = slice(b, min(b + TILE, len(word)))
            distance = square[rows, None] + square[None, columns] - 2 * (count[rows] @ count[columns].T)
            i, j = np.nonzero((distance <= 2) & (key[rows, None] == key[None, columns]))
            i, j = i + a, j + b
            keep = (i < j) & (shorter[i] | shorter[j]) & (~apart[i] | (part[i] != part[j]))
            for i, j in zip(i[keep].tolist(), j[keep].tolist()):
                x, y = sorted((word[i], word[j]), key=len)
                # Words that share both halves meet in the block of the front one.
                if (half[i] < 0 or x[: half[i]] != y[: half[i]]) and one_edit(x, y):
                    yield i, j


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([x for x in (held, batch) if x is not None and x.num_rows]) if held or batch else None
        if table is None or not table.num_rows:
            continue
        held, table = None, table.combine_chunks()
        if batch is not None:  # the last block may go on in the next batch
            begin = int(np.searchsorted(table["block"].to_numpy(), table["block"][-1].as_py()))
            rest = table.slice(begin).combine_chunks().to_batches()
            held, table = rest[0], table.slice(0, begin)
        pairs = np.array(list(_near_in(table)), np.int64).reshape(-1, 2)
        one, two = pa.array(np.concatenate((pairs[:, 0], pairs[:, 1]))), pa.array(np.concatenate((pairs[:, 1], pairs[:, 0])))
        found = {"word": table["word"].take(one), "near": table["word"].take(two), "near_n": table["n"].take(two)}
        yield from pa.table(found).combine_chunks().to_batches()


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for both directions of every near
    pair; ``counted`` has distinct values of ``word`` with their ``n``."""
    size = F.length("word")

    def halves(shorter: bool) -> list[Column]:
        """The word's two blocks as one of the shorter words, or of the longer ones."""
        length = size if shorter else size - 1
        front = F.floor(length / 2).cast("int")
        entry = lambda side, half, text: F.struct(F.xxhash64(length, F.lit(side), text).alias("block"), half.alias("half"), F.lit(shorter).alias("shorter"))
        return [entry(0, F.lit(-1), F.substring("word", F.lit(1), front)), entry(1, front, F.substring("word", size - length + front + 1, size))]

    blocks = counted.select("word", "n", F.explode(F.array(*halves(True), *halves(False))).alias("in")).select("word", "n", "in.*")
    sizes = blocks.groupBy("block").agg(F.count("*").alias("size"), F.max("shorter").alias("open")).filter("size > 1 and open").drop("open")
    parts = F.ceil(F.col("size") / BLOCK)
    dealt = blocks.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), parts))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).withColumn("apart", F.col("part") != F.col("with"))
    # A part meets itself once and every other part once.
    pair = F.when(parts == 1, F.col("block")).otherwise(F.xxhash64("block", F.least("part", "with"), F.greatest("part", "with")))
    dealt = dealt.select(pair.alias("block"), "word", "n", "half", "shorter", "part", "apart")
    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(_near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms.  Chains are short, as counts at
    least double from word to form, and each round doubles the steps taken."""
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = Observation()
        step = now.join(further, "root", "left").observe(moved, F.count("next").alias("n"))
        now = stored(step.select("word", F.coalesce("next", "root").alias("root")), "roots")
        if not moved.get["n"]:
            return now


def word_forms(found: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """Group the spelling variants of the words in column ``word``, one row
    for each occurrence.

    Words of fewer than ``shortest`` characters or ``fewest`` occurrences are
    left out, as are nulls.  Returns per distinct word: ``word``, ``form``
    (its near word with most occurrences, the smallest of equal ones, if it
    has at least ``times`` as many as the word; else null), ``root`` (where
    following forms ends; the word itself without a form), ``n``, ``n_near``
    (how many near words it has) and ``form_n``.  Other columns are ignored;
    an empty table gives an empty result."""
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or chains of forms could go round")
    counted = found.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)
    counted = stored(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    chosen = stored(counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(chosen.filter("form is not null"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
