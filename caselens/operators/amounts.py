"""Which amount of a judgment is the claim, learned from reviewed pages.

Every amount that a text states is a candidate, with the words around it.  A
logistic regression learns from reviewed files which candidates were the
claim, and the most probable one of each text is taken.  So a claim is found
without a known keyword, or written in units of ten thousand yuan, which the
keyword rule does not read.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.operators import models

# A number as the keyword rules read it, before 元 (yuan) or 万元 (ten thousand
# yuan).  It can't begin inside a run of digits, so long ones are read once.
STATED = r"(?U)(?<![0-9０-９,，])[0-9０-９,，]++\.?[0-9０-９]*+\s*+万?元"
# Characters before and after an amount that the model reads, and those right before it.
BEFORE, AFTER, NEAR = 40, 10, 10
# Places in a text that are told apart.
PLACES = 5
# A checked amount may be rounded in the text.
TOLERANCE = 0.05
FEATURES = 1 << 14


def _value(stated: Column) -> Column:
    number = F.translate(F.regexp_replace(stated, r"(?U)[,，\s万元]", ""), "０１２３４５６７８９", "0123456789")
    return F.concat(number, F.when(stated.contains("万"), "e4").otherwise("e0")).try_cast("double")


def stated_amounts(text: Column) -> Column:
    """The amounts above zero that ``text`` states, in their order: an array of
    ``amount`` in yuan and the characters ``before`` and ``after`` it.  Other
    amounts end these characters."""
    around = F.transform(F.split(text, STATED, -1), lambda x: F.struct(F.right(x, F.lit(BEFORE)).alias("end"), F.left(x, F.lit(AFTER)).alias("start")))
    both = F.arrays_zip(F.regexp_extract_all(text, F.lit(STATED), 0).alias("stated"), around.alias("left"), F.slice(around, 2, F.greatest(F.size(around) - 1, F.lit(0))).alias("right"))
    found = F.transform(F.filter(both, lambda x: x["stated"].isNotNull()), lambda x: F.struct(_value(x["stated"]).alias("amount"), x["left"]["end"].alias("before"), x["right"]["start"].alias("after")))
    return F.filter(found, lambda x: x["amount"] > 0)


def _grams(text: Column, mark: str) -> Column:
    """All parts of two and three characters, with ``mark`` before them."""
    parts = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))) for n in (2, 3)]
    return F.concat(*parts)


def _candidates(pages: DataFrame, *keep: str) -> DataFrame:
    """A row for each amount of each text, with what the model reads."""
    rows = pages.select("source_file", *keep, F.posexplode("amounts").alias("place", "found")).select("source_file", *keep, "place", "found.*")
    place = F.concat(F.lit("place "), F.least("place", F.lit(PLACES)).cast("string"))
    clues = F.concat(_grams(F.col("before"), "before "), _grams(F.right("before", F.lit(NEAR)), "near "), _grams(F.col("after"), "after "), F.array(place))
    return rows.withColumn("clues", clues)


def train(reviewed: DataFrame) -> PipelineModel | None:
    """Learn from pages with ``amounts`` and the ``checked`` amount.  Where
    several amounts of a text are right, as when all was awarded, they share
    the weight of one.  None if nothing tells claims from other amounts."""
    right = lambda amount: F.abs(amount - F.col("checked")) <= TOLERANCE * F.col("checked")
    pages = reviewed.withColumn("n_right", F.size(F.filter("amounts", lambda x: right(x["amount"])))).filter("n_right > 0")
    rows = _candidates(pages, "checked", "n_right").withColumn("label", right(F.col("amount")).cast("double"))
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, 1 / F.col("n_right")).otherwise(1.0))
    if rows.select("label").distinct().count() < 2:
        return None
    words = HashingTF(inputCol="clues", outputCol="features", numFeatures=FEATURES, binary=True)
    return models.fit([words, LogisticRegression(maxIter=40, regParam=0.01, weightCol="weight")], rows)


def choose(model: PipelineModel | None, pages: DataFrame) -> DataFrame:
    """source_file and ``learned_amount``, the most probable claim (ties: the
    first), for the pages that state an amount; without a model the first."""
    rows = _candidates(pages)
    if model is None:
        rows = rows.withColumn("chance", F.lit(0.0))
    else:
        rows = model.transform(rows).withColumn("chance", vector_to_array("probability")[1])
    best = F.max(F.struct("chance", -F.col("place"), "amount"))
    return rows.groupBy("source_file").agg(best["amount"].alias("learned_amount"))
