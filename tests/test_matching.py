"""Pages matched with listings, and listing files of several runs, on rows
made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from caselens.operators import listing, matching
from caselens.plans import jobs
from caselens.sources import files

T = dt.datetime(2026, 3, 1)
SITE = "https://judgments.example.org"
LISTING = "ordinal long, case_no string, court string, judgment_date string, list_title string, link string"
PAGES = "source_file string, url string, html string, size_bytes long, stored_at timestamp_ntz"


def _page(body: str) -> str:
    return f'<div class="PDF_box"><p>{body}</p></div>'


def test_pages_are_completed_from_their_listing_entries(spark):
    pages = [("own.html", f"{SITE}/own", _page("（2024）浙01民初1号 裁判日期：2024-02-03")), ("bare.html", f"{SITE}/bare", _page("裁判日期：2024-02-30")), ("lone.html", f"{SITE}/lone", "")]
    store = spark.createDataFrame([(*p, len(p[2]), T) for p in pages], PAGES)
    entries = spark.createDataFrame([
        (4, "late", "浙江省高级人民法院", "2020-01-01", "", "/bare"), (2, " ", None, "2020-1-01", "", "/bare"), (3, " （2020）苏01民初5号 ", "", "2020-13-01", "", " /bare "),
        (1, "other", "北京法院", "2001-01-01", "", "/own"), (5, None, None, None, None, None)], LISTING)
    got = {r.source_file: tuple(r)[1:] for r in matching.complete_case_table(store, entries).collect()}
    assert got == {
        "own.html": ("（2024）浙01民初1号", "北京法院", "北京", dt.date(2024, 2, 3), "page", "listing", "page", 1),
        "bare.html": ("（2020）苏01民初5号", "浙江省高级人民法院", "浙江", dt.date(2020, 1, 1), "listing", "listing", "listing", 3),
        "lone.html": (None, None, None, None, None, None, None, 0),
    }


def test_saved_pages_are_adopted_once(spark, tmp_out):
    number = lambda n: f"（2024）浙01民初{n}号"
    long = lambda text: _page(text + "。" * 500)
    saved = {"a": long(number(1)), "b": long(number(1) + "更长"), "c": long(number(1) + "更长"), "short": _page(number(1)), "none": long("无"), "far": long(number(9)), "held": long(number(2)), "stub": long(number(3))}
    pages = spark.createDataFrame([(f, h, len(h.encode()), T) for f, h in saved.items()], "source_file string, html string, size_bytes long, stored_at timestamp_ntz")
    entries = spark.createDataFrame([(i, f" {number(n)}", "", "", "", link) for i, n, link in ((7, 1, "/x"), (5, 1, "/y"), (8, 2, ""), (9, 3, ""))], LISTING)
    path = os.path.join(tmp_out, "store")
    spark.createDataFrame([(f"{number(2)}.html", "u", "x", 501, T), (f"{number(3)}.html", "u", "x", 500, T)], PAGES).write.parquet(path)
    got = {r.saved_file: (r.status, r.ordinal, r.target_file) for r in jobs.run_adopt_saved_pages(spark, pages, entries, path).collect()}
    one = f"{number(1)}.html"
    assert got == {
        "a": ("duplicate", 5, one), "b": ("adopted", 5, one), "c": ("duplicate", 5, one), "short": ("unusable", None, None), "none": ("no_case_no", None, None),
        "far": ("not_listed", None, None), "held": ("existing", 8, f"{number(2)}.html"), "stub": ("adopted", 9, f"{number(3)}.html")}
    rows = sorted((r.source_file, r.url, r.size_bytes) for r in spark.read.parquet(path).collect())
    assert rows == sorted([(f"{number(2)}.html", "u", 501), (f"{number(3)}.html", "u", 500), (one, f"{SITE}/y", len(saved["b"].encode())), (f"{number(3)}.html", "", len(saved["stub"].encode()))])


def test_listing_files_merge_into_one(spark, tmp_out):
    fields = lambda *x: dict(zip(listing.LISTING_FIELDS, x))
    runs = {1: [fields("一号", "", "", "t", "/1"), fields("", "", "", "题\n\"引\"", "")], 3: [fields("", "", "", "题\n\"引\"", ""), fields(" 一号", "院", "", "", ""), fields("", "", "", "", "")]}
    rows = [{"run_id": r, "ordinal": i + 1, **x} for r, xs in runs.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "run_id long, ordinal long, " + files.LISTING_SCHEMA)
    folder = os.path.join(tmp_out, "listings")
    files.write_listing_files(df.repartition(3), folder)
    for run, entries in runs.items():
        (path,) = glob.glob(os.path.join(folder, f"run_id={run}", "part-*"))
        text = open(path, encoding="utf-8").read()
        assert "案号" in text and [list(x.values()) for x in json.loads(text)] == [list(x.values()) for x in entries]
    got = sorted(tuple(r) for r in listing.merge_listings(files.read_listing_files(spark, folder)).collect())
    assert got == [(3, 1, "", "", "", "题\n\"引\"", "", 1, 2), (3, 2, " 一号", "院", "", "", "", 1, 2), (3, 3, "", "", "", "", "", 3, 1)]
    os.makedirs(os.path.join(folder, "run_id=4"))
    with open(os.path.join(folder, "run_id=4", "x.txt"), "w") as f:
        f.write('{"no": "array"}')
    with pytest.raises(Exception, match="not a JSON array"):
        files.read_listing_files(spark, folder).collect()
