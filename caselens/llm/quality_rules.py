"""Quality by weak supervision.

Each rule looks at one statistic of a text and votes for good, for bad, or
abstains between its two bounds.  Texts are good, or bad in one of several
ways, one for each rule.  Expectation-maximisation over the counts of vote
patterns estimates how common each kind is and how each rule votes on it, and
the posterior probability of a good text decides.  So no rule has a veto: a
vote against a text counts for little where it is rare enough to be a slip, and
for much where such votes are too many for that.  All work on documents is SQL
expressions; the estimation sees at most one count for each pattern of votes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.session import stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
STEPS = 200
# A rule speaks for at least this share of the good texts it votes on, and for
# at most this share of the texts that are bad in its own way.
SPARES, MISSES = 0.99, 0.5

# Statistic: bound up to which it speaks for a text, bound above which against it.
RULES = {
    "symbols_per_word": (0.05, 0.2),
    "repeated_share": (0.2, 0.5),
    "duplicate_line_share": (0.1, 0.5),
    "upper_share": (0.2, 0.6),
    "shouts_per_word": (0.05, 0.3),
    "words_off_length": (0.0, 1.0),
    "sameness": (0.7, 0.9),
}


class Kind(NamedTuple):
    """A kind of text: its share of all, and how often each rule that votes
    on such a text speaks for it."""

    share: float
    praise: tuple[float, ...]


def _bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside a run of three that occurs twice or more in the text."""

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda a, x: a + x)

    def places(runs: Column) -> Column:
        again = F.filter(runs, lambda x, i: (F.get(runs, i - 1)["h"] == x["h"]) | (F.get(runs, i + 1)["h"] == x["h"]))
        return _bound(F.sort_array(F.transform(again, lambda x: x["p"])), covered)

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    runs = F.transform(starts, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("p")))
    return _bound(F.sort_array(runs), places)


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each text; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    in_words = _bound(F.regexp_extract_all(text, F.lit(WORD), 0), lambda w: F.struct(F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct"), _repeated_words(w).alias("n_repeat_words")))
    in_lines = _bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = rows.select(
        "id", in_words.alias("w"), in_lines.alias("l"), (F.length(text) - _without(text, BLANKS)).alias("word_chars"),
        _without(text, SYMBOLS).alias("n_symbols"), _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"), _without(text, "!").alias("n_shouts"))
    return counts.select("id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in ("w.n_words", "w.n_distinct", "w.n_repeat_words", "l.n_lines", "l.n_dup_lines", "word_chars", "n_symbols", "n_upper", "n_shouts")])


def _statistic(name: str) -> Column:
    words = F.greatest("n_words", F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "shouts_per_word": F.col("n_shouts") / words,
        # 0 for usual lengths, over 1 for very short or long words.
        "words_off_length": F.greatest(3 - mean, (mean - 8) / 2, F.lit(0.0)),
        "sameness": 1 - F.col("n_distinct") / words,
    }[name]


def vote(name: str) -> Column:
    """1 for good, 0 for bad, -1 to abstain."""
    good, bad = RULES[name]
    value = _statistic(name)
    return F.when(value <= good, 1).when(value > bad, 0).otherwise(-1)


def _log_chance(votes: tuple[int, ...], kind: Kind) -> float:
    return math.log(kind.share) + sum(math.log(p if v else 1 - p) for v, p in zip(votes, kind.praise) if v >= 0)


def _memberships(votes: tuple[int, ...], kinds: list[Kind]) -> list[float]:
    logs = [_log_chance(votes, k) for k in kinds]
    parts = [math.exp(x - max(logs)) for x in logs]
    return [x / sum(parts) for x in parts]


def posterior(votes: tuple[int, ...], kinds: list[Kind]) -> float:
    """The probability that a text with these votes is good."""
    return _memberships(votes, kinds)[0]


def estimate(patterns: list[tuple[tuple[int, ...], int]], steps: int = STEPS) -> list[Kind]:
    """The kinds of texts, the good ones first, from the counts of vote
    patterns.

    ``SPARES`` and ``MISSES`` keep the meaning of the kinds.  Without them,
    counts alone could not tell a common way to be bad from a rule that is
    often wrong about good texts."""
    n = len(patterns[0][0]) if patterns else len(RULES)
    kinds = [Kind(0.8, (0.995,) * n), *(Kind(0.2 / n, tuple(0.1 if i == j else 0.9 for i in range(n))) for j in range(n))]
    total = sum(count for _, count in patterns)
    for _ in range(steps if patterns else 0):
        share = [0.0] * len(kinds)
        praised, asked = ([[0.0] * n for _ in kinds] for _ in range(2))
        for votes, count in patterns:
            for k, p in enumerate(_memberships(votes, kinds)):
                share[k] += p * count
                for j, v in enumerate(votes):
                    if v >= 0:
                        praised[k][j] += p * count * v
                        asked[k][j] += p * count
        new = []
        for k in range(len(kinds)):
            # Half a vote on either side keeps every chance off 0 and 1.
            praise = [(x + 0.5) / (y + 1) for x, y in zip(praised[k], asked[k])]
            if k == 0:
                praise = [max(x, SPARES) for x in praise]
            else:
                praise[k - 1] = min(praise[k - 1], MISSES)
            new.append(Kind((share[k] + 0.5) / (total + 0.5 * len(kinds)), tuple(praise)))
        kinds = new
    return kinds


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, the counts of ``text_statistics``,
    each rule's vote as ``vote_<rule>``, and ``quality``, the posterior
    probability that the text is good.  Empty texts get what their votes say;
    repeated rows are judged one by one."""
    names = [f"vote_{r}" for r in RULES]
    rows = stored(text_statistics(docs, id_col, text_col).withColumns({f"vote_{r}": vote(r) for r in RULES}), "votes")
    counted = rows.groupBy(*names).count().collect()  # at most 3 ** len(RULES) rows
    kinds = estimate([(tuple(r[:-1]), r[-1]) for r in sorted(counted)])

    def chance(kind: Kind) -> Column:
        log = F.lit(math.log(kind.share))
        for name, p in zip(names, kind.praise):
            log = log + F.when(F.col(name) == 1, math.log(p)).when(F.col(name) == 0, math.log(1 - p)).otherwise(0.0)
        return F.exp(log)

    good, *bad = (chance(k) for k in kinds)
    return rows.withColumn("quality", good / (good + sum(bad))).withColumnRenamed("id", id_col)
