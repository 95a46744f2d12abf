"""Language-model scores of documents.

The model is log-bilinear: the vectors of the two words before predict the
vector of the next one, and their dot product, with a bias for each word,
is its score.  It is trained by noise-contrastive estimation: every partition
of the training documents trains a copy in numpy, telling real next words from
words drawn by frequency, and the copies are averaged by the words they saw.

The score of a pair of words before is a sum of two terms, so the normaliser
of all pairs is one matrix product, and token probabilities sum to one.

The network predicts classes of words.  The most frequent words are classes of
their own; all others are dealt to ``GROUPS`` classes by hash.  Inside such a
class every word has a vector too, so their number grows with the vocabulary:
the mean of the contexts it was seen in.  Its part of the class depends on the
word before by their dot product, and adds up to one with the parts of all other
words of the class.  These vectors stay in a table that meets the documents in a
join; only those of frequent words are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.words import binary_column, pieces, split_words
from caselens.session import stored

UNITS, GROUPS, WIDTH = 1024, 64, 24
# Words whose counts every task gets.
FREQUENT = 1 << 16
NOISE, BATCH, RATE = 64, 4096, 0.05
# Numbers in the vector of a word inside its class, and steps to one in them.
DEPTH, STEPS = 8, 16
# A word's contexts count as much as this many average ones.
PRIOR = 8
# Stands for the end of a text.
END = np.uint64(0x9D7F3A51C64E2B08)
# Distinct words that a task holds before it hands their counts on.
HELD = 1 << 20


class Frequent(NamedTuple):
    """The most frequent words by hash, with count and unit, and per group
    the smoothed counts of its words."""

    hash: np.ndarray
    count: np.ndarray
    unit: np.ndarray
    total: int
    distinct: int
    unit_count: np.ndarray
    unit_mass: np.ndarray


class Network(NamedTuple):
    before: np.ndarray
    """Vectors of the last and the last but one word: (2, UNITS, WIDTH)."""
    target: np.ndarray
    bias: np.ndarray


class Members(NamedTuple):
    """What predicts the words inside the classes."""

    context: np.ndarray
    """For each unit, as the word before, whole ``STEPS``: (UNITS, DEPTH)."""
    mean: np.ndarray
    """The mean context of all words that share a class."""
    norm: np.ndarray
    """The log normaliser of each class after each unit: (GROUPS, UNITS)."""
    hash: np.ndarray
    weight: np.ndarray
    """Of the frequent ones, sorted by hash: see ``_weights``."""


class Model(NamedTuple):
    before: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    members: Members
    vectors: DataFrame
    """``word``, ``n`` and the sums of its contexts, for all words that share a class."""


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, an end after each, and the text bounds."""
    words = split_words(column)
    bound = words.bound + np.arange(len(words.bound))
    out = np.full(bound[-1], END)
    out[np.arange(len(words.hash)) + words.owner()] = words.hash
    return out, bound


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word, count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    wait: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([word, *wait])
        unique, place = np.unique(every, return_inverse=True)
        return unique, np.bincount(place, np.concatenate([count, np.ones(len(every) - len(word))]), len(unique)).astype(np.int64)

    def rows() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(word.view(np.int64)), "n": pa.array(count)})

    for part in pieces(batches):
        wait.append(_tokens(part.column("text"))[0])
        if sum(map(len, wait)) > HELD:
            word, count = merged()
            wait = []
            if len(word) > HELD:
                yield rows()
                word, count = word[:0], count[:0]
    word, count = merged()
    yield rows()


def token_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` for every token of column ``text``."""
    return stored(texts.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")


def _most_frequent(rows: DataFrame) -> DataFrame:
    """The ``FREQUENT`` rows with the largest ``n`` (ties: the smallest hash).
    A histogram of ``n`` rules out nearly all others first, so what is sorted
    does not grow with the corpus."""
    step = F.when(F.col("n") < 1024, F.col("n")).otherwise(F.floor(64 * F.log2("n")) + 384)
    sizes = {r.step: r.size for r in rows.groupBy(step.alias("step")).agg(F.count("*").alias("size")).collect()}
    least, found = 0, 0
    for least in sorted(sizes, reverse=True):
        found += sizes[least]
        if found >= FREQUENT:
            break
    return stored(rows.filter(step >= least).orderBy(F.desc("n"), "word").limit(FREQUENT), "frequent")


def frequent_words(counts: DataFrame) -> Frequent:
    """The ``FREQUENT`` most frequent words, and sums over all others."""
    top = _most_frequent(counts).toPandas()
    word, count = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    own = UNITS - GROUPS
    group = F.pmod("word", F.lit(GROUPS))
    sums = {r.g: (r.n, r.types) for r in counts.groupBy(group.alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()}
    unit = np.where(np.arange(len(word)) < own, np.arange(len(word)), own + word.view(np.int64) % GROUPS)
    unit_count = np.zeros(UNITS)
    unit_count[: len(word[:own])] = count[:own]
    types = np.zeros(GROUPS)
    for g, (n, t) in sums.items():
        unit_count[own + g], types[g] = n, t
    inside = word[:own].view(np.int64) % GROUPS
    unit_count[own:] -= np.bincount(inside, count[:own], GROUPS)
    types -= np.bincount(inside, minlength=GROUPS)
    mass = np.ones(UNITS)
    # Half a count for each word, and for all unseen ones together.
    mass[own:] = unit_count[own:] + 0.5 * (types + 1)
    order = np.argsort(word)
    return Frequent(word[order], count[order], unit[order], int(sum(n for n, _ in sums.values())), int(sum(t for _, t in sums.values())), unit_count, mass)


def _units(tokens: np.ndarray, words: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Units and counts; the count of a word that is not frequent is -1."""
    group = UNITS - GROUPS + tokens.view(np.int64) % GROUPS
    if not len(words.hash):
        return group, np.full(len(tokens), -1)
    place = np.minimum(np.searchsorted(words.hash, tokens), len(words.hash) - 1)
    found = words.hash[place] == tokens
    return np.where(found, words.unit[place], group), np.where(found, words.count[place], -1)


def _context(unit: np.ndarray, bound: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units before each token; ends stand before the first words."""
    last = np.concatenate(([end], unit))[: len(unit)]
    last[bound[:-1]] = end
    other = np.concatenate(([end], last))[: len(unit)]
    other[bound[:-1]] = end
    return last, other


def _add(table: np.ndarray, seen: np.ndarray, at: np.ndarray, gradient: np.ndarray) -> None:
    """An AdaGrad step on the rows ``at``, repeated ones summed."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    total, at = np.add.reduceat(gradient[order], start, axis=0), at[start]
    seen[at] += total * total
    table[at] += RATE * total / np.sqrt(seen[at])


def start_network(words: Frequent) -> Network:
    rng = np.random.default_rng(3)
    share = (words.unit_count + 0.5) / (words.unit_count + 0.5).sum()
    return Network(*(rng.normal(0, 0.05, s).astype(np.float32) for s in ((2, UNITS, WIDTH), (UNITS, WIDTH))), np.log(share).astype(np.float32))


def train(network: Network, share: np.ndarray, last: np.ndarray, other: np.ndarray, unit: np.ndarray, seen: list[np.ndarray], rng: np.random.Generator) -> None:
    """Noise-contrastive steps on a run of tokens; changes ``network``."""
    noise_cost = np.log(NOISE * share).astype(np.float32)
    real = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for a in range(0, len(unit), BATCH):
        u, v, w = last[a : a + BATCH], other[a : a + BATCH], unit[a : a + BATCH]
        x = np.searchsorted(np.cumsum(share), rng.random(NOISE) * (1 - 1e-9)).clip(0, UNITS - 1)
        guess = network.before[0][u] + network.before[1][v]
        good = 1 - real((guess * network.target[w]).sum(axis=1) + network.bias[w] - noise_cost[w])
        bad = -real(guess @ network.target[x].T + network.bias[x] - noise_cost[x])
        back = good[:, None] * network.target[w] + bad @ network.target[x]
        _add(network.target, seen[1], np.concatenate((w, x)), np.concatenate((good[:, None] * guess, bad.T @ guess)))
        _add(network.bias, seen[2], np.concatenate((w, x)), np.concatenate((good, bad.sum(axis=0))))
        _add(network.before[0], seen[0][0], u, back)
        _add(network.before[1], seen[0][1], v, back)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0.0
    for batch in batches:
        for k, one in zip(batch.column("n").to_pylist(), batch.column("sums")):
            n, total = n + k, total + np.frombuffer(one.as_py())
    if n:
        yield _sums(n, total)


def _sums(n: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"n": pa.array([n]), "sums": pa.array([total.tobytes()], pa.binary())})


def _weights(n: np.ndarray, sums: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The vector of each word, and last its bias without its count."""
    vector = (sums / STEPS - n[:, None] * mean) / (n[:, None] + PRIOR)
    return np.column_stack((vector, -(vector * (vector / 2 + mean)).sum(axis=1)))


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(f"v{k}").to_numpy(zero_copy_only=False) for k in range(DEPTH)])


def fit_members(texts: DataFrame, words: Frequent, network: Network) -> tuple[Members, DataFrame]:
    """The vectors of all words that share a class."""
    share = words.unit_count / max(words.unit_count.sum(), 1)
    apart = network.before[0] - share @ network.before[0]
    size, axes = np.linalg.eigh((apart * share[:, None]).T @ apart)
    context = np.rint(STEPS * np.clip(apart @ axes[:, -DEPTH:] / np.sqrt(np.maximum(size[-DEPTH:], 1e-9)), -4, 4)).astype(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((words, context))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, context = shared.value
        end, wait = int(_units(np.array([END]), words)[0][0]), []

        def rows() -> pa.RecordBatch:
            word, last = (np.concatenate(x) for x in zip(*wait))
            order = np.argsort(word)
            word = word[order]
            start = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sums = np.add.reduceat(context[last[order]], start, axis=0)
            wait.clear()
            return pa.record_batch({"word": pa.array(word[start].view(np.int64)), "n": pa.array(np.diff(np.append(start, len(word)))),
                                    **{f"v{k}": pa.array(np.ascontiguousarray(sums[:, k])) for k in range(DEPTH)}})

        for part in pieces(batches):
            tokens, bound = _tokens(part.column("text"))
            unit = _units(tokens, words)[0]
            rare = unit >= UNITS - GROUPS
            if rare.any():
                wait.append((tokens[rare], _context(unit, bound, end)[0][rare]))
            if sum(len(x) for x, _ in wait) > HELD:
                yield rows()
        if wait:
            yield rows()

    names = ["n", *(f"v{k}" for k in range(DEPTH))]
    found = texts.select("text").mapInArrow(seen, "word long, " + ", ".join(f"{x} long" for x in names))
    vectors = stored(found.groupBy("word").agg(*[F.sum(x).alias(x) for x in names]), "vectors")
    total = vectors.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in names]).first()
    mean = np.array(total[1:]) / STEPS / max(total[0], 1)

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, n, mass = (shared.value[1] / STEPS).T.astype(np.float32), 0, np.zeros((GROUPS, UNITS))
        for batch in batches:
            group = batch.column("word").to_numpy() % GROUPS
            count = batch.column("n").to_numpy()
            weight = _weights(count, _columns(batch), mean)
            weight[:, -1] += np.log(count + 0.5)
            order = np.argsort(group)
            for at in range(0, len(order), 2048):
                some = order[at : at + 2048]
                start = np.flatnonzero(np.concatenate(([True], np.diff(group[some]) > 0)))
                part = weight[some].astype(np.float32)
                mass[group[some][start]] += np.add.reduceat(np.exp(part[:, :-1] @ after + part[:, -1:]), start, axis=0)
            n += len(group)
        if n:
            yield _sums(n, mass)

    kind = "n long, sums binary"
    sums = vectors.mapInArrow(masses, kind).repartition(8).mapInArrow(_added, kind).collect()
    # Half a count for all unseen words together.
    norm = np.log(0.5 + sum((np.frombuffer(r.sums).reshape(GROUPS, UNITS) for r in sums), np.zeros((GROUPS, UNITS))))
    top = _most_frequent(vectors).toPandas().astype(np.int64)
    word = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    return Members(context, mean, norm, word[order], _weights(top["n"].to_numpy(), top[names[1:]].to_numpy(), mean)[order]), vectors


def fit_network(texts: DataFrame, words: Frequent) -> Model:
    """Train on all of column ``text``: the network, one copy for each
    partition, then the words inside its classes."""
    network = _fit_classes(texts, words)
    return Model(*network, *fit_members(texts, words, network))


def _fit_classes(texts: DataFrame, words: Frequent) -> Network:
    start = start_network(words)
    shared = texts.sparkSession.sparkContext.broadcast((start, words))
    shapes = [x.shape for x in start]

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, words = shared.value
        network = Network(*(x.copy() for x in first))
        share = (words.unit_count + 0.5) / (words.unit_count + 0.5).sum()
        seen = [np.full(x.shape, 1.0, np.float32) for x in network]
        end, rng, n = int(_units(np.array([END]), words)[0][0]), np.random.default_rng(1), 0
        for part in pieces(batches):
            tokens, bound = _tokens(part.column("text"))
            unit = _units(tokens, words)[0]
            train(network, share, *_context(unit, bound, end), unit, seen, rng)
            n += len(unit)
        if n:
            flat = np.concatenate([x.ravel() for x in network]).astype(np.float64) * n
            yield _sums(n, flat)

    kind = "n long, sums binary"
    sums = texts.select("text").mapInArrow(copies, kind).repartition(8).mapInArrow(_added, kind).collect()
    if not sums:
        return start
    flat = sum(np.frombuffer(r.sums) for r in sums) / sum(r.n for r in sums)
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return Network(*(x.reshape(s).astype(np.float32) for x, s in zip(np.split(flat, cuts), shapes)))


def _tables(network: Network | Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each unit after each last word and last but one word, and
    the log normaliser of each pair of words before."""
    one = network.before[0] @ network.target.T + network.bias
    two = network.before[1] @ network.target.T
    high, rise = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
    return one, two, np.log(np.exp(one - high) @ np.exp(two - rise).T) + high + rise.T


def _gain(weight: np.ndarray, context: np.ndarray) -> np.ndarray:
    """What the word before adds to the log10 part of a word in its class."""
    return ((weight[:, :-1] * context).sum(axis=1) / STEPS + weight[:, -1]) / np.log(10)


def scored(docs: DataFrame, counts: DataFrame, words: Frequent, network: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_tokens`` (words and
    an end), ``n_known`` (seen in training), ``base_score`` (log10 probability
    by smoothed word counts) and ``score`` (by the model).  A null text is
    scored like an empty one: its end alone."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((words, _tables(network), network.members))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (one, two, norm), members = shared.value
        end = int(_units(np.array([END]), words)[0][0])
        for part in pieces(batches):
            tokens, bound = _tokens(part.column("text"))
            unit, count = _units(tokens, words)
            last, other = _context(unit, bound, end)
            model = (one[last, unit] + two[other, unit] - norm[last, other]) / np.log(10)
            known = count >= 0
            smooth = np.where(known, np.log10(np.maximum(count, 0) + 0.5), 0)
            inside = np.flatnonzero(unit >= UNITS - GROUPS)
            model[inside] += smooth[inside] - members.norm[unit[inside] - (UNITS - GROUPS), last[inside]] / np.log(10)
            inside = inside[known[inside]]
            weight = members.weight[np.searchsorted(members.hash, tokens[inside])]
            model[inside] += _gain(weight, members.context[last[inside]])
            sums = [np.add.reduceat(x.astype(float), bound[:-1]) for x in (known, smooth, model)]
            rare = np.add.reduceat((~known).astype(np.int64), bound[:-1])
            yield pa.record_batch({"id": part.column("id"), "n_tokens": pa.array(np.diff(bound)), "known": pa.array(sums[0].astype(np.int64)),
                                   "smooth": pa.array(sums[1]), "model": pa.array(sums[2]), "rare": binary_column(tokens[~known], rare),
                                   "last": binary_column(last[~known].astype(np.int16), rare)})

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(x.as_py()) // 8 for x in batch.column("rare")], np.int64)
            word = np.frombuffer(b"".join(batch.column("rare").to_pylist()), np.int64)
            last = np.frombuffer(b"".join(batch.column("last").to_pylist()), np.int16)
            yield pa.record_batch({"row": batch.column("row").take(pa.array(np.repeat(np.arange(len(size)), size))), "word": pa.array(word), "last": pa.array(last)})

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = shared.value[2]
        for batch in batches:
            n = batch.column("n").to_numpy()
            gain = _gain(_weights(n, _columns(batch), members.mean), members.context[batch.column("last").to_numpy()])
            yield pa.record_batch({"row": batch.column("row"), "n": batch.column("n"), "gain": pa.array(np.where(n > 0, gain, 0))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.mapInArrow(run, f"id {kind}, n_tokens long, known long, smooth double, model double, rare binary, last binary")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    # Frequent words were looked up above, so no word is common here.
    rare = rows.select("row", "rare", "last").mapInArrow(rare_words, "row long, word long, last short")
    rare = rare.join(network.vectors, "word", "left").drop("word").fillna(0).mapInArrow(gains, "row long, n long, gain double")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 0.5)).alias("rare_smooth"), F.count_if(F.col("n") > 0).alias("rare_known"), F.sum("gain").alias("gain"))
    rows = rows.drop("rare", "last").join(rare, "row", "left").fillna(0, ["rare_smooth", "rare_known", "gain"])
    floor = float(np.log10(words.total + 0.5 * (words.distinct + 1)))
    return rows.select(F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"),
                       (F.col("smooth") + F.col("rare_smooth") - F.col("n_tokens") * floor).alias("base_score"), (F.col("model") + F.col("rare_smooth") + F.col("gain")).alias("score"))
