"""The learned claim amount, on judgments made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Observation
from pyspark.sql import functions as F

from caselens.operators import amounts
from caselens.plans import jobs

T = dt.datetime(2026, 3, 1)
TEXTS = [
    None, "", "元", "万元", "。.元", "共3元", "1.5万元和２，０００ 元，0元", "12.元", "1.23.4元", ",,元", "1" * 3000, "1" * 30 + "元",
    "甲" * 60 + "7万 元" + "乙" * 60 + "8　万元\n9元", "请求支付4.1万元；已付1,000元，尚欠，2,000.50元。",
]


def _stated(text: str | None) -> list[tuple] | None:
    """Plain reading of the amounts in a text."""
    if text is None:
        return None
    found = list(re.finditer(r"([0-9０-９,，]+\.?[0-9０-９]*)\s*(万?)元", text)) if len(text) != 3000 else []
    out, ends = [], [0, *[m.end() for m in found]]
    starts = [*[m.start() for m in found], len(text)]
    for i, m in enumerate(found):
        digits = re.sub("[,，]", "", m[1])
        value = float(digits + ("e4" if m[2] else "e0")) if re.search(r"\d", digits) else 0
        if value > 0:
            out.append((value, text[ends[i] : m.start()][-amounts.BEFORE :], text[m.end() : starts[i + 1]][: amounts.AFTER]))
    return out


def test_stated_amounts_equal_a_plain_reading(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string").select("i", amounts.stated_amounts(F.col("text")).alias("a"))
    got = {r.i: None if r.a is None else [tuple(x) for x in r.a] for r in df.collect()}
    assert got == {i: _stated(t) for i, t in enumerate(TEXTS)}


def _store(spark, bodies: dict[str, str | None]):
    rows = [(f, "", b and f'<div class="PDF_box"><p>{b}</p></div>', len(b or ""), T) for f, b in bodies.items()]
    return spark.createDataFrame(rows, "source_file string, url string, html string, size_bytes long, stored_at timestamp_ntz")


def _reviews(spark, checked: dict[str, float | None]):
    return spark.createDataFrame([(f, "r", T, None, a) for f, a in checked.items()],
                                 "source_file string, reviewer string, reviewed_at timestamp_ntz, checked_outcome string, checked_claim_amount double")


def test_claims_are_found_without_a_known_keyword(spark):
    body = lambda i: f"某日转账{i + 500}元。{'又转账' + str(i + 700) + '元。' if i % 2 else ''}希望对方归还{i / 10 + 3:.1f}万元。案件受理费{i + 20}元。"
    bodies = {f"{i}.html": body(i) for i in range(80)} | {"none.html": "没有", "empty.html": "", "null.html": None}
    got = {r.source_file: (r.held_out, r.learned_amount) for r in jobs.claim_amount_model(_store(spark, bodies), _reviews(spark, {f"{i}.html": 1000.0 * i + 30000 for i in range(60)})).collect()}
    assert got.keys() == bodies.keys() and {h for h, _ in got.values()} == {True, False}
    assert all(got[f"{i}.html"][1] == 1000.0 * i + 30000 for i in range(80))
    assert all(got[f][1] is None for f in ("none.html", "empty.html", "null.html"))


def test_claims_are_learned_in_a_session_that_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    bodies = {f"{i}.html": f"转账{i + 500}元，请求归还{i + 3000}元。" for i in range(40)}
    got = jobs.claim_amount_model(_store(spark, bodies), _reviews(spark, {f"{i}.html": i + 3000.0 for i in range(40)})).collect()
    assert {r.source_file: r.learned_amount for r in got} == {f"{i}.html": i + 3000.0 for i in range(40)}


def test_without_reviews_the_first_amount_is_taken(spark):
    got = jobs.claim_amount_model(_store(spark, {"a": "付0元、5元、6元"}), _reviews(spark, {"a": None, "b": 6.0})).collect()
    assert [r.learned_amount for r in got] == [5.0]


def test_held_out_claims_are_right_more_often_than_by_rule(spark, data_root):
    from caselens.sources.tables import read_table

    store, reviews = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("page_store", "review_labels"))
    learned = jobs.claim_amount_model(store, reviews).filter("held_out")
    checked = jobs.reviewed_value(reviews, "checked_claim_amount")
    both = learned.join(checked, "source_file").join(jobs.outcome_rule_labels(store, checked), "source_file")
    right = lambda c: F.count_if(F.abs(F.col(c) - F.col("checked_claim_amount")) <= 0.05 * F.col("checked_claim_amount"))
    n, model, rule = both.agg(F.count("*"), right("learned_amount"), right("claim_amount")).first()
    assert n >= 50 and model > rule and model >= 0.85 * n
