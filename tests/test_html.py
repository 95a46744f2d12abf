"""The page tree helper and the page-parsing queries."""

from __future__ import annotations

import pytest

from caselens.functions import browser, html
from caselens.operators import documents, listing
from caselens.plans import jobs


def test_container_order_and_empty_container_wins():
    page = "<body><div id='content'><p>a</p></div><div class='PDF_box'></div></body>"
    assert html.page_fields(page)["text"] == ""
    page = "<html><body><p> one </p><br><b>two<i> three</i></b></body></html>"
    assert html.page_fields(page)["text"] == "one\ntwo\nthree"


def test_plain_tree_rules():
    # Unclosed tags, a stray end tag, entities, a comment and a script holding "</p>".
    page = ("<div class='PDF_box'><p>x &amp; y<p>z</span>w<!-- c --></div><script>var s = \"</p>\";</script>"
            "<p>after</p>")
    assert html.page_fields(page)["text"] == "x & y\nz\nw"
    assert html.page_fields("")["text"] == ""
    assert html.page_fields(None)["text"] == ""


def test_whole_document_when_no_container():
    assert html.page_fields("<title>T</title><article>A<br>B</article>")["text"] == "T\nA\nB"


def test_metadata_fallbacks():
    page = (
        "<div class='PDF_title'> 甲 <b>与乙</b> </div>"
        "<h4 class='x clearfix'><span>审理法院：</span>某法院</h4>"
        "<table><tr><td>案 由</td><td>民间借贷纠纷</td><td>x</td></tr></table>"
        "<div id='content'>（2025）琼00执1号之一</div>"
    )
    f = html.page_fields(page)
    assert f["title"] == "甲与乙"
    assert f["court"] == "审理法院： 某法院"
    assert f["cause"] == "民间借贷纠纷"
    assert f["case_no"] == ""
    page = "<h4 class='clearfix'><span>审理法院：</span><a> 浙江省示例市人民法院 </a></h4><div id='aydiv'>点击了解更多</div>"
    f = html.page_fields(page)
    assert f["court"] == "浙江省示例市人民法院" and f["cause"] == "点击了解更多"


def test_docket_fallback_in_spark(spark):
    pages = spark.createDataFrame(
        [("a.html", "<div id='content'>（2025）琼00执1号之一</div>"), ("b.html", "<div id='ahdiv'>（2024）X</div>")],
        "source_file string, html string",
    )
    got = {r.source_file: r.case_no for r in documents.parse_documents(pages).collect()}
    assert got == {"a.html": "（2025）琼00执1号", "b.html": "（2024）X"}


def test_fixture_page_gives_all_fields(spark):
    # A made-up judgment page.
    page = """<html><body>
<div class="PDF_title">甲某与乙某借款纠纷一审民事判决书</div>
<h4 class="clearfix"><span>审理法院：</span><a>浙江省示例市人民法院</a></h4>
<div id="ahdiv">（2025）浙00民初1号</div><div id="aydiv">民间借贷纠纷</div>
<div class="PDF_box">
  <div>立案日期：2025-01-03</div>
  <div>原告甲某，委托丙某律师。</div>
  <div>被告乙某经公告送达未到庭。</div>
  <div>诉讼请求：偿还借款10,000元。</div>
  <div>经腾讯电子签订立的借条合法有效，本院部分支持。</div>
  <div>判决如下：乙某偿还8000元。</div>
  <div>裁判日期：2025-02-02</div>
</div></body></html>"""
    store = spark.createDataFrame([("f.html", "u", page, len(page.encode()), None)],
                                  "source_file string, url string, html string, size_bytes long, stored_at timestamp")
    r = jobs.parse_cases(store).first()
    assert (r.case_no, r.cause, r.claim_amount, r.judgment_amount, r.support_rate, r.outcome, r.court, r.province,
            r.trial_days, r.defendant_absent, r.esign_validity, r.plaintiff_counsel, r.public_notice) == (
        "（2025）浙00民初1号", "民间借贷纠纷", 10000.0, 8000.0, 0.8, "部分胜诉", "浙江省示例市人民法院", "浙江",
        30, "是", "是", "律师", "是")
    assert r.parse_error is None


def test_readable_copy_is_largest_then_latest(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    store = spark.createDataFrame(
        [("f", "u", "stub", 4, t2), ("f", "u", "<p>full</p>", 11, t1), ("g", "u", "<p>a</p>", 8, t1),
         ("g", "u", "<p>b</p>", 8, t2)],
        "source_file string, url string, html string, size_bytes long, stored_at timestamp",
    )
    got = {r.source_file: r.text for r in documents.extract_main_text(store).collect()}
    assert got == {"f": "full", "g": "b"}


def test_case_links():
    page = ("<table><tr><td><a class='caseName x' href='../d?docId=a+b&amp;k=1'> T1 </a></td><td> 法院 </td>"
            "<td>（2025）X号</td><tr><td><a class='caseName'>T2</a><td>c2</table>"
            "<div><a class='caseName' href=''>T3</a></div><a class='other' href='x'>no</a>")
    links = browser.case_links(page)
    assert [x["link_text"] for x in links] == ["T1", "T2", "T3"]
    assert links[0]["href"] == "../d?docId=a+b&k=1"
    assert links[0]["cells"] == ["T1", "法院", "（2025）X号"]
    assert links[1]["href"] is None and links[1]["cells"] == ["T2", "c2"]
    assert links[2]["cells"] == [] and links[2]["href"] == ""


def test_explode_result_hits_takes_latest_copy(spark):
    import datetime as dt

    a = "<table><tr><td><a class='caseName' href='/x'>old</a></td></tr></table>"
    b = "<table><tr><td><a class='caseName' href='/y'>new</a></td><td>c</td></tr></table>"
    pages = spark.createDataFrame(
        [(1, 1, dt.datetime(2026, 3, 1), a), (1, 1, dt.datetime(2026, 3, 2), b), (1, 1, dt.datetime(2026, 3, 2), b)],
        "run_id long, page_no int, saved_at timestamp, html string",
    )
    rows = listing.explode_result_hits(pages).collect()
    assert [(r.row_no, r.href, r.link_text, list(r.cells)) for r in rows] == [(0, "/y", "new", ["new", "c"])]


def test_one_parse_per_page_in_plan(spark, sf01):
    from caselens.plans import queries

    plan = queries.parse_cases(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_single_fact_steps(spark):
    from caselens.operators import facts

    df = spark.createDataFrame([("诉讼请求：偿还１２，０００ 元。判决如下：给付8000元。被告未到庭。青海省海南藏族自治州法院",)], "main_text string")
    for step in (facts.with_claim_amount, facts.with_judgment_amount, facts.with_support_rate, facts.with_outcome,
                 facts.with_trial_days, facts.with_defendant_absent, facts.with_term_validity,
                 facts.with_plaintiff_counsel, facts.with_public_notice, facts.with_snippet):
        df = step(df)
    r = facts.with_province(df, "main_text").first()
    assert (r.claim_amount, r.judgment_amount, r.support_rate, r.defendant_absent, r.province) == (
        12000.0, 8000.0, 0.67, "是", "海南")


def test_split_text_runs_form_one_node():
    assert html.page_fields("<body><p>a < b &amp; c</p><p>x<!--c-->y</p></body>")["text"] == "a < b & c\nx\ny"


def test_marked_sections_are_comments(spark):
    # Office declarations, made up for the test, in an otherwise plain page.
    from caselens.functions.pages import page_has_content, parse_page, result_page_links
    from pyspark.sql import functions as F

    page = "<![foo[x]]><div id='content'>甲<![if !supportLists]>乙</div><table><tr><td>1</td><td><a class='caseName' href='/d'>t</a></td></tr></table>"
    row = spark.createDataFrame([(page,)], "html string").select(
        parse_page("html").alias("p"), page_has_content("html").alias("c"), result_page_links("html").alias("l")).first()
    assert row.p.parse_error is None and row.p.text == "甲\n乙" and row.c and row.l[0].href == "/d"


@pytest.mark.parametrize("parse, text", [("parse_page", "text"), ("parse_whole_page", "page_text")])
def test_a_large_batch_is_parsed_a_few_pages_at_a_time(parse, text):
    import tracemalloc

    import pyarrow as pa

    from caselens.functions import pages

    batch = pa.array([f"<body><p>{i}</p><p>{'文' * 5000}</p></body>" for i in range(3000)])
    tracemalloc.start()
    rows = getattr(pages, parse).func(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rows) == 3000 and rows[2999][text].as_py() == "2999\n" + "文" * 5000
    assert peak < 30e6  # texts of all pages are 60 MB as Python strings


@pytest.mark.parametrize("parse, text", [("stream_page", "text"), ("stream_whole_page", "page_text")])
def test_parsed_pages_leave_before_the_next_are_parsed(parse, text):
    import pyarrow as pa

    from caselens.functions import pages

    batch = pa.array([f"<body><p>{i}</p><p>{'文' * 5000}</p></body>" for i in range(3000)])
    start, n, held = pa.total_allocated_bytes(), 0, 0
    for rows in getattr(pages, parse).func(iter([batch, batch[:1]])):
        assert rows[0][text].as_py() == f"{n % 3000}\n" + "文" * 5000
        n, held = n + len(rows), max(held, pa.total_allocated_bytes() - start)
    assert n == 3001
    assert held < 30e6  # texts of all pages are 45 MB in Arrow


def test_stored_pages_are_parsed_as_a_stream(spark):
    from pyspark.util import PythonEvalType

    store = spark.range(0, 1500, 1, 1).selectExpr("concat(id, '.html') source_file", "concat('<body><p>', id, '</p></body>') html")
    docs = documents.parse_documents(store)
    assert f"], {PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF}" in docs._jdf.queryExecution().executedPlan().toString()
    assert {r.source_file: r.text for r in docs.collect()} == {f"{i}.html": str(i) for i in range(1500)}
