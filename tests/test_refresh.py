"""The shareable case table, and a whole refresh after a crawl.  Names and
pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

from caselens.plans import jobs
from caselens.sources import files
from caselens.sources.tables import read_table

T = dt.datetime(2026, 3, 1)
PAGES = "source_file string, url string, html string, size_bytes long, stored_at timestamp_ntz"


def test_shared_cases_name_no_party(spark, tmp_out):
    head = '<div class="PDF_title">王小明与王小诉讼请求案</div>'
    pages = {
        "outside": f'{head}<p>原告：王小</p><p>被告: 王小明，住某市</p><div class="PDF_box">诉讼请求：王小明付王小5元{"。" * 182}王小明付</div>',
        "empty": f'{head}<p>原告：王小</p><div class="PDF_box"></div>',
        "plain": f'{head}<div class="PDF_box"><p>诉讼请求：王小明付5元</p></div>',
        "blank": "",
    }
    path = os.path.join(tmp_out, "store")
    spark.createDataFrame([(f, "", h, len(h), T) for f, h in pages.items()] + [("blank", "", None, None, T)], PAGES).write.parquet(path)
    shared = {r.source_file: r for r in jobs.run_share_case_table(spark, path, os.path.join(tmp_out, "csv")).collect()}
    assert {f: (r.title, r.n_parties) for f, r in shared.items()} == {
        "outside": ("当事人2与当事人1诉讼请求案", 2), "empty": ("当事人1明与当事人1诉讼请求案", 1), "plain": ("王小明与王小诉讼请求案", 0), "blank": (None, 0)}
    whole = f"诉讼请求：当事人2付当事人15元{'。' * 182}当事人2付"
    assert shared["outside"].claim_snippet == whole[:200] + "…" and shared["empty"].claim_snippet is None
    parsed = {r.source_file: r.asDict() for r in jobs.parse_cases(spark.read.parquet(path)).drop("parse_error").collect()}
    for f, row in shared.items():
        same = {c: v for c, v in row.asDict().items() if c != "n_parties" and (not row.n_parties or c not in ("title", "claim_snippet"))}
        assert same == {c: parsed[f][c] for c in same}
    (part, *_) = sorted(glob.glob(os.path.join(tmp_out, "csv", "part-*")))
    assert open(part, "rb").read().startswith(b"\xef\xbb\xbf")


def test_a_second_refresh_changes_nothing(spark, sf001, tmp_out):
    table = lambda name: read_table(spark, sf001, name)
    store, at = os.path.join(tmp_out, "store"), "2026-04-01 00:00:00"
    table("page_store").write.parquet(store)
    before = spark.read.parquet(store).count()
    refresh = lambda cases, when: jobs.run_refresh(spark, table("listing"), table("fetch_attempts"), table("saved_pages"), cases, store, *(os.path.join(tmp_out, x) for x in ("log", "cases", "reports")), when)
    reports = lambda cases: sorted(tuple(r) for r in jobs.analysis_overview(cases).collect())

    first = refresh(table("case_export").unionByName(table("case_archive")), at)
    rows, pages = reports(first), spark.read.parquet(store)
    n = pages.count()
    assert n > before and table("page_store").exceptAll(pages).isEmpty()
    names = lambda df: {r.source_file for r in df.select("source_file").distinct().collect()}
    assert names(first) == names(pages) | names(table("case_export")) | names(table("case_archive")) and first.count() == len(names(first))
    assert len(glob.glob(os.path.join(tmp_out, "reports", "*", "part-*.csv"))) == 8

    second = refresh(files.read_version(spark, os.path.join(tmp_out, "cases")), "2026-05-01 00:00:00")
    assert reports(second) == rows and spark.read.parquet(store).count() == n
