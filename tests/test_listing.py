"""Listing operators on rows with known answers."""

from __future__ import annotations

import hashlib
import json
import os
import re
from urllib.parse import parse_qs, urljoin, urlsplit

import pandas as pd
import pytest

from caselens.operators import listing
from caselens.plans import queries

ORIGIN = "https://judgments.example.org"


def test_resolve_relative_forms(spark):
    want = {
        "../d/i.html?docId=x": "https://h.example/a/d/i.html?docId=x",
        "/a/./b/../c?q=1+2/3": "https://h.example/a/c?q=1+2/3",
        "x.html": "https://h.example/a/b/x.html",
        "./y/../z": "https://h.example/a/b/z",
        "?q=1": "https://h.example/a/b/i.html?q=1",
        "  https://h/x \n": "https://h/x",
        "//cdn.example/p": "https://cdn.example/p",
    }
    df = spark.createDataFrame(list(enumerate(want)), "ordinal long, link string")
    got = {r.ordinal: r.url for r in listing.resolve_links(df, "https://h.example/a/b/i.html").collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


def test_first_result_row_of_a_case_stays(spark):
    # Result rows made up for the test: a case comes back on a later page, and
    # rows without a docket number are told apart by their links.
    case, other = "（2021）浙01民初5号", "（2021）浙01民初6号"
    rows = [
        (1, 1, 0, [case, "杭州某人民法院", "2021-05-01"], "甲", "/d?docId=1"),
        (1, 1, 1, [], "乙", "/d?docId=2"),
        (1, 2, 0, [case], "丙", "/d?docId=3"),
        (1, 2, 1, [], "丁", "/d?docId=2"),
        (1, 2, 2, [other], "戊", "/d?docId=1"),
        (2, 1, 0, [case], "己", "/d?docId=1"),
    ]
    hits = spark.createDataFrame(rows, "run_id long, page_no int, row_no int, cells array<string>, link_text string, href string")
    got = sorted((r.run_id, r.ordinal, r.list_title) for r in listing.dedupe_listing(hits).collect())
    assert got == [(1, 1, "甲"), (1, 2, "乙"), (1, 3, "戊"), (2, 1, "己")]


def test_dedupe_is_idempotent(spark, sf01):
    once = queries.dedupe_listing(spark, sf01)
    again_hits = once.selectExpr(
        "run_id", "page_no", "row_no", "array(case_no, court, judgment_date) as cells", "list_title as link_text",
        "link as href")
    twice = listing.dedupe_listing(again_hits)
    assert twice.count() == once.count()


def test_listing_fields_branches(spark):
    # Made-up result rows covering the cell rules.
    rows = [
        (1, 1, 0, ["第12号", "某法院", "2025-13-40"], " 标题 ", "/doc?a=1"),
        (1, 1, 1, ["（2020）宁03", "01民初23701号", "宁夏某人民法院"], "t", "../doc/x"),
        (1, 1, 2, ["某" * 130 + "法院", "x"], "", None),
    ]
    df = spark.createDataFrame(rows, "run_id long, page_no int, row_no int, cells array<string>, link_text string, href string")
    got = {r.row_no: r for r in listing.listing_fields(df).collect()}
    assert (got[0].case_no, got[0].court, got[0].judgment_date, got[0].list_title, got[0].link) == (
        "第12号", "某法院", "2025-13-40", "标题", ORIGIN + "/doc?a=1")
    assert got[1].case_no == "（2020）宁03 01民初23701号"
    assert got[1].link == "../doc/x"
    assert (got[2].court, got[2].link) == ("", "")


def test_build_listing_ordinals_are_dense(spark, sf01):
    df = queries.build_listing_from_hits(spark, sf01).toPandas()
    for _, g in df.groupby("run_id"):
        assert sorted(g.ordinal) == list(range(1, len(g) + 1))


def test_head_listing(spark, sf01):
    lst = listing.head_listing(queries.head_listing(spark, sf01), 25)
    assert sorted(r.ordinal for r in lst.collect()) == list(range(1, 26))


def test_read_listing_json(spark, tmp_out):
    from caselens.sources.files import read_listing_json

    path = os.path.join(tmp_out, "listing.json")
    items = [{"案号": "x"}, {"case_no": "A", "court": "C", "judgment_date": "", "list_title": "T", "link": "../d"}, 7]
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(items, fh, ensure_ascii=False)
    rows = {r.ordinal: r for r in read_listing_json(spark, path).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].case_no == "A" and rows[2].link == "../d"
    assert rows[3].case_no is None and rows[3].link is None


def test_listing_lines_round_trip(spark, sf01, tmp_out):
    from caselens.sources.files import read_listing_lines, write_json

    src = queries.head_listing(spark, sf01)
    path = os.path.join(tmp_out, "listing_lines")
    write_json(src, path)
    back = read_listing_lines(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_file_key_examples(spark):
    from caselens.functions.urls import file_key
    from pyspark.sql import functions as F

    rows = [(1, " A/1:2 ", "https://x/d?docId=z"), (3, "", "https://x/d?docId=a+b&docId=c"),
            (12, None, "https://x/d?q=1"), (4, "", "https://x/d?docId=&docId=k%2Fm")]
    df = spark.createDataFrame(rows, "ordinal long, case_no string, url string")
    got = [r.k for r in df.select(file_key(F.col("case_no"), F.col("url"), F.col("ordinal")).alias("k")).collect()]
    assert got[0] == "A_1_2.html"
    assert got[1] == "doc_" + hashlib.sha256("3:a b".encode()).hexdigest()[:24] + ".html"
    assert got[2] == "item_0012_" + hashlib.sha256(b"https://x/d?q=1").hexdigest()[:24] + ".html"
    assert got[3] == "doc_" + hashlib.sha256("4:k/m".encode()).hexdigest()[:24] + ".html"


def test_resolve_random_links(spark):
    """Against Python's urljoin, which agrees with RFC 3986 except that it
    drops empty path segments ("a//b"); those are left out here."""
    import random

    rng = random.Random(5)
    parts = ["..", ".", "doc", "a", "b.html", "index.html"]
    tails = ["", "?docId=a+b/c", "?x=1&docId=%2F", "#f", "?q=../x"]
    links = []
    for _ in range(400):
        segs = [rng.choice(parts) for _ in range(rng.randint(1, 6))]
        lead = rng.choice(["", "/", "./", "../", "../../", "//host.example/"])
        links.append(lead + "/".join(segs) + rng.choice(tails))
    df = spark.createDataFrame(list(enumerate(links)), "ordinal long, link string")
    got = {r.ordinal: r.url for r in listing.resolve_links(df).collect()}
    for i, s in enumerate(links):
        t = s.strip()
        if not t:
            assert i not in got
            continue
        if t.startswith("//"):
            # urljoin keeps dot segments behind a host, so it gets the path alone.
            host, _, path = t[2:].partition("/")
            assert got[i] == urljoin(f"https://{host}/", f"/{path}"), s
            continue
        assert got[i] == (t if t.startswith("http") else urljoin(listing.SEARCH_PAGE, t)), s


def test_resolve_keeps_empty_segments(spark):
    # RFC 3986 section 5.2.4 keeps empty segments: ..//. resolves to /website//.
    df = spark.createDataFrame([(1, "..//.?x=1")], "ordinal long, link string")
    assert listing.resolve_links(df).first().url == "https://judgments.example.org/website//?x=1"
