"""How far reports can be trusted: rule errors corrected by reviews, and
intervals for win rates."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.text import strip
from caselens.operators.reports import round_half_even
from caselens.session import stored

DRAWS = 10_000
# Numbers drawn at once.
CHUNK = 2_000_000


def corrected_shares(ruled: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Shares of the true outcomes among the files of ``ruled`` (source_file,
    outcome), given the reviewed outcomes of some of them (source_file,
    checked_outcome).

    The files of one rule label divide as its reviewed files do; a label
    without any is taken as right.  One row for each label: ``outcome``,
    ``n_rule``, ``rule_share`` and ``corrected_share``."""
    pairs = ruled.join(reviewed, "source_file", "left").groupBy("outcome", "checked_outcome").agg(F.count("*").alias("n"))
    pairs = stored(pairs, "outcome-pairs")  # at most one row for each pair of labels
    checked = F.when(F.col("checked_outcome").isNotNull(), F.col("n"))
    rule = pairs.groupBy("outcome").agg(F.sum("n").alias("n_rule"), F.sum(checked).alias("n_checked"))
    parts = pairs.join(rule, "outcome").filter("checked_outcome is not null or n_checked is null")
    true = parts.select(F.coalesce("checked_outcome", "outcome").alias("outcome"), (F.col("n_rule") * F.coalesce(F.col("n") / F.col("n_checked"), F.lit(1.0))).alias("files"))
    both = rule.select("outcome", "n_rule", F.lit(0.0).alias("files")).unionByName(true.withColumn("n_rule", F.lit(0).cast("long")))
    sums = both.groupBy("outcome").agg(F.sum("n_rule").alias("n_rule"), F.sum("files").alias("files"))
    total = rule.agg(F.sum("n_rule").alias("total"))
    return sums.crossJoin(F.broadcast(total)).select("outcome", "n_rule", (F.col("n_rule") / F.col("total")).alias("rule_share"), (F.col("files") / F.col("total")).alias("corrected_share"))


def _intervals(table: pa.Table) -> pa.Table:
    """Percentiles of one group's mean over random draws of courts."""
    table = table.sort_by("court")
    name = [table[c][0].as_py() for c in ("grouped_by", "value")]
    rng = np.random.default_rng(zlib.crc32("\n".join(name).encode()))
    n, score, every = table["n"].to_numpy(), table["score"].to_numpy(), table["courts"][0].as_py()
    rates = []
    for at in range(0, DRAWS, step := max(1, CHUNK // len(n))):
        # How many of all picks fall on the group's courts, and on which.
        picks = rng.binomial(every, len(n) / every, min(step, DRAWS - at))
        picks = rng.multinomial(picks, np.full(len(n), 1 / len(n)))
        rows = picks @ n
        rates.append((picks @ score)[rows > 0] / rows[rows > 0])
    low, high = np.quantile(np.concatenate(rates), [0.025, 0.975], method="inverted_cdf")
    return pa.table({"grouped_by": [name[0]], "value": [name[1]], "n": pa.array([n.sum()], pa.int64()), "rate": [score.sum() / n.sum()],
                     "n_courts": pa.array([len(n)], pa.int64()), "low": [low], "high": [high]})


def win_rate_intervals(measures: DataFrame) -> DataFrame:
    """Win rates per cause and per province with 95% intervals.

    Judgments of one court resemble each other, so whole courts are drawn: as
    many as there are, with replacement.  ``measures`` has ``court``,
    ``cause_key``, ``province_key`` and ``score``; rows without a score don't
    count, and courts are equal without white space at their ends.  A task gets
    one row for each court of a group, never the judgments.  Draws are random
    but the same in every run."""
    scored = measures.filter("score is not null").select(F.coalesce(strip("court"), F.lit("")).alias("court"), "score", F.explode(F.create_map(
        F.lit("cause"), F.col("cause_key"), F.lit("province"), F.col("province_key"))).alias("grouped_by", "value"))
    summed = stored(scored.groupBy("grouped_by", "value", "court").agg(F.count("*").alias("n"), F.sum("score").alias("score")), "court-scores")
    courts = summed.agg(F.count_distinct("court").alias("courts"))
    found = summed.crossJoin(F.broadcast(courts)).groupBy("grouped_by", "value").applyInArrow(
        _intervals, "grouped_by string, value string, n long, rate double, n_courts long, low double, high double")
    return found.select("grouped_by", "value", "n", round_half_even(F.col("rate"), 4).alias("win_rate"), "n_courts", "low", "high")
