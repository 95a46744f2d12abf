"""What becomes of cases: outcomes on appeal, and what goes with success."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions import rules as R
from caselens.functions.text import DOCKET_PATTERN, main_text
from caselens.session import stored

APPELLANT = "上诉人"
LARGE_CLAIM = 100_000
PENALTY = 0.005


def _same_brackets(case_no: Column) -> Column:
    return F.translate(case_no, "（）", "()")


def appeal_outcome_changes(corpus: DataFrame) -> DataFrame:
    """Each appeal with the judgment it reviews, where the corpus has that
    one: both files, numbers and outcomes, whether the plaintiff's outcome
    changed, and the days between the judgments.

    A text's own docket number is its first; an appeal names an appellant and
    another number, the first of which is the judgment appealed.  Several
    texts with that number count as one, the smallest file name."""
    text = corpus.select("source_file", "judgment_date", main_text("text").alias("main"))
    numbers = text.withColumn("numbers", F.regexp_extract_all("main", F.lit(DOCKET_PATTERN), 0)).filter(F.size("numbers") > 0)
    own = F.get("numbers", F.lit(0))
    other = F.get(F.filter("numbers", lambda x: _same_brackets(x) != _same_brackets(own)), F.lit(0))
    # Read twice below, so the texts are searched once.
    cases = stored(numbers.select("source_file", "judgment_date", R.outcome(F.col("main")).alias("outcome"), own.alias("case_no"),
                                  F.when(F.col("main").contains(APPELLANT), _same_brackets(other)).alias("appealed")), "appeals")
    original = cases.groupBy(_same_brackets(F.col("case_no")).alias("appealed")).agg(
        F.min(F.struct("source_file", "case_no", "outcome", "judgment_date")).alias("o"))
    both = cases.filter(F.col("appealed").isNotNull()).join(original, "appealed")
    unknown = (F.col("outcome") == R.UNKNOWN) | (F.col("o.outcome") == R.UNKNOWN)
    return both.select(
        F.col("source_file").alias("appeal_file"), F.col("o.source_file").alias("original_file"),
        F.col("case_no").alias("appeal_case_no"), F.col("o.case_no").alias("original_case_no"),
        F.col("o.outcome").alias("original_outcome"), F.col("outcome").alias("appeal_outcome"),
        F.when(~unknown, F.col("outcome") != F.col("o.outcome")).alias("changed"),
        F.datediff("judgment_date", "o.judgment_date").alias("days_between"))


def success_factors() -> dict[str, Column]:
    """What may go with a plaintiff's success, as conditions on case rows."""
    return {
        "lawyer": F.col("plaintiff_counsel") == R.LAWYER,
        "defendant_absent": F.col("defendant_absent") == R.YES,
        "public_notice": F.col("public_notice") == R.YES,
        "esign_validity": F.col("esign_validity") == R.YES,
        "large_claim": F.col("claim_amount") >= LARGE_CLAIM,
    }


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Coefficients, the intercept last, with the least mean log loss plus
    ``penalty`` times the squares of all but the intercept; by Newton steps,
    halved while they overshoot.  ``y`` must hold both classes."""
    x, share = np.column_stack([x, np.ones(len(x))]), weight / weight.sum()
    ridge = np.append(np.full(x.shape[1] - 1, 2 * penalty), 0.0)

    def loss(b: np.ndarray) -> float:
        return float(share @ (np.logaddexp(0, x @ b) - y * (x @ b)) + (ridge * b * b).sum() / 2)

    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (share * (p - y)) + ridge * b
        step = np.linalg.solve((x.T * (share * p * (1 - p))) @ x + np.diag(ridge + 1e-12), slope)
        while loss(b - step) > loss(b) + 1e-12:
            step = step / 2
        b = b - step
        if np.abs(step).max() < 1e-12:
            break
    return b


def outcome_drivers(cases: DataFrame) -> DataFrame:
    """For each factor the cases that have it, their success rate, and the odds
    ratio with the other factors held equal.

    Cases without a clear outcome are left out.  The model depends on the data
    only through the number of cases for each combination of factors and
    outcome, at most 64, so the cluster counts and the fit is exact."""
    factors = success_factors()
    flags = [F.coalesce(c, F.lit(False)).cast("int").alias(name) for name, c in factors.items()]
    won = F.col("outcome").isin(R.WIN, R.PARTIAL).cast("int")
    counts = cases.filter(F.col("outcome") != R.UNKNOWN).select(*flags, won.alias("won")).groupBy(*factors, "won").count().collect()
    table = np.array([tuple(r) for r in sorted(counts)], float).reshape(-1, len(factors) + 2)
    x, y, n = table[:, :-2], table[:, -2], table[:, -1]
    if not len(table):
        odds = [None] * len(factors)
    elif y.min() == y.max():
        odds = [1.0] * len(factors)
    else:
        odds = [math.exp(b) for b in fit_logistic(x, y, n)[:-1]]
    have = [(int(n @ f), float(n @ (f * y))) for f in x.T]
    rows = [(name, k, won / k if k else None, ratio) for name, (k, won), ratio in zip(factors, have, odds)]
    return cases.sparkSession.createDataFrame(rows, "factor string, n bigint, success_rate double, odds_ratio double")
