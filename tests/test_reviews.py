"""Reviews against the rules, page metadata against the listing, and learned
checks, on made-up pages with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from caselens.operators import models
from caselens.plans import jobs, queries
from caselens.sources.tables import read_table

T = dt.datetime(2026, 3, 1)
WON, LOST = "支持原告的全部诉讼请求", "驳回原告的全部诉讼请求"


def _page(case_no: str, ruling: str) -> str:
    return f'<div class="PDF_box"><p>{case_no}</p><p>诉讼请求：判令被告偿还借款10000元。</p><p>判决如下：{ruling}。</p></div>'


@pytest.fixture(scope="module")
def store(spark):
    # Made-up pages; c.html is stored twice, as a stub first.
    pages = [("a.html", "u/a", _page("（2024）浙01民初1号", WON)), ("b.html", "u/b", _page("（2024）浙01民初2号", LOST)),
             ("c.html", "u/c", "<p>x</p>"), ("c.html", "u/c", _page("（2024）浙01民初1号", LOST)), ("d.html", "u/d", "")]
    return spark.createDataFrame([(f, u, h, len(h.encode()), T) for f, u, h in pages], "source_file string, url string, html string, size_bytes long, stored_at timestamp_ntz")


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "source_file string, reviewer string, reviewed_at timestamp_ntz, checked_outcome string, checked_claim_amount double")


def test_rules_against_reviews(spark, store):
    rule = {r.source_file: r.outcome for r in jobs.parse_cases(store).collect()}
    later = T + dt.timedelta(days=1)
    reviews = _reviews(spark, [
        ("a.html", "x", T, "败诉", 1.0), ("a.html", "y", later, rule["a.html"], 10000.0),  # the later review counts
        ("b.html", "x", T, rule["b.html"], 9.0), ("c.html", "x", T, "部分胜诉", None),
        ("d.html", "x", T, None, 5.0), ("gone.html", "x", T, "败诉", 5.0)])
    table = {(r.rule_outcome, r.checked_outcome): r.n for r in jobs.rule_accuracy_vs_review(store, reviews).collect()}
    assert sum(table.values()) == 3 and table[(rule["c.html"], "部分胜诉")] == 1 and table[(rule["a.html"], rule["a.html"])] >= 1
    error = jobs.claim_extraction_error(store, reviews).first()
    assert (error.n_checked, error.n_exact, error.n_missing, error.n_wrong) == (3, 1, 1, 1)
    agreed = {r.reviewer: (r.n_reviews, r.n_agree) for r in jobs.reviewer_agreement(store, reviews).collect()}
    assert agreed == {"x": (3, 1 + (rule["a.html"] == "败诉")), "y": (1, 1)}


def test_listing_against_pages(spark, store):
    listing = spark.createDataFrame([(1, "（2024）浙01民初2号", "", "http://h/b"), (2, "other", "", "http://h/b"), (3, "x", "", "http://h/none"), (4, "x", "", "")],
                                    "ordinal long, case_no string, court string, link string")
    pages = store.replace({"u/b": "http://h/b"}, subset="url")
    got = {r.ordinal: (r.page_case_no, r.case_no_match, r.court_match) for r in jobs.listing_page_mismatch(listing, pages).collect()}
    assert got == {1: ("（2024）浙01民初2号", True, None), 2: ("（2024）浙01民初2号", False, None)}


def test_case_numbers_claimed_twice(spark, store):
    from caselens.operators.documents import case_number_collisions

    assert [tuple(r) for r in case_number_collisions(store).collect()] == [("（2024）浙01民初1号", 2, ["a.html", "c.html"])]


def test_longest_cause_in_a_title(spark):
    docs = spark.createDataFrame([("a", "甲与乙买卖合同纠纷一审"), ("b", "合同纠纷"), ("c", "无"), ("d", None), ("e", "")], "source_file string, title string")
    causes = spark.createDataFrame([("合同纠纷", 9), ("买卖合同纠纷", 1)], "cause string, seen long")
    assert {r.source_file: r.title_cause for r in models.match_titles(docs, causes).collect()} == {"a": "买卖合同纠纷", "b": "合同纠纷"}


def test_learned_outcomes_beat_the_rules_on_held_out_files(spark, sf01):
    checked = jobs.reviewed_value(read_table(spark, sf01, "review_labels"), "checked_outcome")
    rules = queries.parse_cases(spark, sf01).select("source_file", "outcome")
    found = queries.outcome_classifier(spark, sf01).join(checked, "source_file").join(rules, "source_file")
    rows = found.filter(models.held_out("source_file", "012")).collect()

    def f1(guess: str) -> float:
        names = {r.checked_outcome for r in rows}
        hits = {x: sum(r[guess] == x == r.checked_outcome for r in rows) for x in names}
        return sum(2 * hits[x] / (sum(r[guess] == x for r in rows) + sum(r.checked_outcome == x for r in rows)) for x in names) / len(names)

    assert f1("predicted_outcome") > f1("outcome"), (f1("predicted_outcome"), f1("outcome"))


def test_learned_causes_on_held_out_files(spark, sf01):
    found = queries.cause_classifier(spark, sf01).filter("held_out")
    rows = found.join(queries.extract_page_metadata(spark, sf01), "source_file").collect()
    assert rows and sum(r.predicted_cause == r.cause for r in rows) >= 0.9 * len(rows)
