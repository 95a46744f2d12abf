"""Approximate queries stay inside their stated error, and pages that fail
to parse are kept as quarantined rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from caselens.functions import pages
from caselens.plans import jobs, queries


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rates = sorted(r.support_rate for r in queries.support_rates(spark, folder).collect() if r.support_rate is not None)
    n = len(rates)
    for r in queries.approx_support_rate_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(rates) if v == r.value]
        assert ranks, r
        assert any(abs(k - r.p * n) <= 0.01 * n for k in ranks) or (
            min(ranks) <= r.p * n + 0.01 * n and max(ranks) >= r.p * n - 0.01 * n), r


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_and_heavy_hitters(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lst = pd.read_parquet(os.path.join(folder, "listing.parquet"))
    cn = lst.case_no.dropna().str.strip()
    cn = cn[cn != ""]
    row = queries.approx_distinct_case_numbers(spark, folder).first()
    assert row.n_entries == len(cn)
    assert abs(row.approx_distinct - cn.nunique()) <= 0.02 * cn.nunique()
    courts = lst.court.dropna().str.strip()
    courts = courts[courts != ""]
    counts = courts.value_counts()
    got = {r.court: r.approx_n for r in queries.approx_top_courts(spark, folder).collect()}
    total = len(courts)
    for court, c in counts.items():
        if c >= 0.01 * total:
            assert court in got and abs(got[court] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert court not in got


def test_failed_page_is_quarantined(spark):
    batch = pages._parse_batch(pd.Series([5, "<div class='PDF_box'>诉讼请求100元</div>"], dtype=object))
    assert batch.parse_error[0] is not None and batch.text[0] is None
    assert batch.parse_error[1] is None
    docs = spark.createDataFrame(
        [("bad.html", None, None, None, None, None, "TypeError: boom"),
         ("ok.html", "诉讼请求100元", "", "", "", "", None)],
        "source_file string, text string, case_no string, cause string, court string, title string, parse_error string",
    )
    rows = {r.source_file: r for r in jobs.cases_from_documents(docs).collect()}
    bad = rows["bad.html"]
    assert bad.parse_error == "TypeError: boom"
    assert all(getattr(bad, c) is None for c in jobs.CASE_COLUMNS if c not in ("source_file", "parse_error"))
    ok = rows["ok.html"]
    assert ok.claim_amount == 100.0 and ok.outcome == "无法判断" and ok.case_no is None
