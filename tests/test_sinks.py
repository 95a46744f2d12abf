"""Sinks round-trip their tables."""

from __future__ import annotations

import glob
import os

from caselens.sources import files


def test_csv_has_bom_and_reads_back(spark, tmp_out):
    df = spark.createDataFrame([("a\nb", " x ", ""), ("c", "d", None)], "s string, t string, u string")
    path = os.path.join(tmp_out, "csv")
    files.write_csv(df, path, single_file=True)
    part = glob.glob(os.path.join(path, "part-*.csv"))[0]
    raw = open(part, "rb").read()
    assert raw.startswith("﻿".encode())
    back = files.read_cases_csv(spark, path)
    assert back.columns == ["s", "t", "u"]
    assert sorted(tuple(r) for r in back.collect()) == [("a\nb", " x ", ""), ("c", "d", "")]


def test_json_lines_keep_chinese(spark, tmp_out):
    df = spark.createDataFrame([("案号",)], "v string")
    path = os.path.join(tmp_out, "json")
    files.write_json(df, path)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(path, "part-*.json")))
    assert "案号" in text


def test_publish_version_switches_readers(spark, tmp_out):
    root = os.path.join(tmp_out, "store")
    first = files.publish_version(spark, spark.createDataFrame([(1,)], "v int"), root)
    assert [r.v for r in files.read_version(spark, root).collect()] == [1]
    files.publish_version(spark, spark.createDataFrame([(2,)], "v int"), root)
    assert [r.v for r in files.read_version(spark, root).collect()] == [2]
    assert os.path.isdir(first)


def test_failure_log_lines(spark, tmp_out):
    df = spark.createDataFrame([(1, "https://x/a", "标题"), (2, "https://x/b", "")], "ordinal long, url string, list_title string")
    log = os.path.join(tmp_out, "failures")
    files.append_failures(df, log)
    files.append_failures(df.limit(1), log)
    lines = sorted(line for p in glob.glob(os.path.join(log, "part-*")) for line in open(p, encoding="utf-8").read().splitlines())
    assert lines == ["https://x/a\t标题", "https://x/a\t标题", "https://x/b\t"]


def test_read_pages_folder(spark, tmp_out):
    folder = os.path.join(tmp_out, "pages")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.html"), "wb") as fh:
        fh.write(b"<p>x\r\ny</p>\xff")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("no")
    rows = files.read_pages(spark, folder).collect()
    assert [r.source_file for r in rows] == ["a.html"]
    assert rows[0].html.startswith("<p>x\ny</p>") and rows[0].size_bytes == 12


def test_case_table_is_published_with_chinese_names_and_plain_amounts(spark, tmp_out):
    from caselens.plans import jobs

    row = {"case_no": "（2024）浙01民初1号", "claim_amount": 12000000.0, "judgment_amount": 0.5, "support_rate": 0.1, "trial_days": 31, "source_file": "a.html"}
    cases = spark.createDataFrame([row], jobs.CASE_SCHEMA)
    csv_path, json_path = os.path.join(tmp_out, "csv"), os.path.join(tmp_out, "json")
    jobs.write_cases(cases, csv_path, json_path)
    header = "".join(open(p, encoding="utf-8-sig").readline() for p in glob.glob(os.path.join(csv_path, "part-*.csv")))
    assert header.startswith("案号,案由,诉请标的额,判决标的额,标的支持率,")
    back = files.read_cases_csv(spark, csv_path).first()
    assert (back.claim_amount, back.judgment_amount, back.support_rate, back.trial_days, back.cause) == ("12000000", "0.5", "0.10", "31", "")
    assert spark.read.json(json_path).first()["诉请标的额"] == "12000000"


def test_saved_listing_with_chinese_names(spark, tmp_out):
    # A made-up listing: one entry under each kind of name, and one that is no object.
    path = os.path.join(tmp_out, "listing.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[{"案号": "一号", "受理法院": "甲法院", "裁判日期": "2024-01-02", "列表标题": "标题", "链接": "/a"}, 7, {"case_no": "二号", "link": "/b"}]')
    rows = [tuple(r) for r in files.read_listing_json(spark, path).orderBy("ordinal").collect()]
    assert rows == [(1, "一号", "甲法院", "2024-01-02", "标题", "/a"), (2, None, None, None, None, None), (3, "二号", None, None, None, "/b")]
