"""Exact medians against plain Python."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from caselens.operators import medians


def test_medians_of_distinct_and_repeated_values(spark, monkeypatch):
    rng = random.Random(6)
    groups = {"distinct": [rng.uniform(-1e9, 1e9) for _ in range(5001)], "even": [rng.random() for _ in range(4000)], "few": [0.1, 0.1, 0.3, 7.0],
              "one": [2.5], "two": [1.0, 2.0], "same": [3.0] * 999, None: [float(x) for x in range(10)], "none": [None]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("few", None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    want = {g: statistics.median(v) for g, v in groups.items() if v != [None]}
    for accuracy in (medians.ACCURACY, 50):
        monkeypatch.setattr(medians, "ACCURACY", accuracy)
        assert {r.key: r.median for r in medians.exact_median(df, F.col("v"), key=F.col("g")).collect()} == want
    assert medians.exact_median(df, F.col("v")).first().median == statistics.median(v for _, v in rows if v is not None)
    assert [r.median for r in medians.exact_median(df.limit(0), F.col("v")).collect()] == [None]
    assert medians.exact_median(df.limit(0), F.col("v"), key=F.col("g")).count() == 0


def test_few_values_are_ranked(spark):
    df = spark.range(200_000).select(F.xxhash64("id").cast("double").alias("v"))
    plan = medians.exact_median(df, F.col("v"))
    assert plan.first().median == df.agg(F.median("v")).first()[0]
