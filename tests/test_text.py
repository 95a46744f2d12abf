"""Text helpers agree with Python's own string functions."""

from __future__ import annotations

import random
import sys

from pyspark.sql import functions as F

from caselens.functions.text import main_text, strip

WHITE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


def test_strip_matches_python(spark):
    rng = random.Random(3)
    pool = WHITE + list("ab 号（）​﻿")
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.s for r in df.select("i", strip(F.col("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (v.strip() if v is not None else None), repr(v)


def test_main_text_folds_line_ends(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n\r\nd",), (None,)], "t string")
    assert [r.m for r in df.select(main_text("t").alias("m")).collect()] == ["a\nb\nc\n\nd", ""]
