"""Whole jobs write what they promise."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from caselens.plans import jobs, queries
from caselens.sources import files
from caselens.sources.tables import read_table
from tests.test_workbooks import read as read_workbooks


def _copy_store(src_folder, dest):
    """A writable copy of the page store as a folder of part files."""
    src = os.path.join(src_folder, "page_store.parquet")
    if os.path.isdir(src):
        shutil.copytree(src, dest)
    else:
        os.makedirs(dest)
        shutil.copy(src, os.path.join(dest, "part-0.parquet"))


def test_ingest_batch_appends_pages_and_failures(spark, sf01, tmp_out):
    store = os.path.join(tmp_out, "store")
    _copy_store(sf01, store)
    before = spark.read.parquet(store).count()
    log = os.path.join(tmp_out, "failures")
    status, totals = jobs.run_ingest_batch(
        spark, read_table(spark, sf01, "listing"), read_table(spark, sf01, "fetch_attempts"), store, log)
    rows = {r.ordinal: r.status for r in status.collect()}
    n_stored = sum(1 for s in rows.values() if s == "stored")
    after = spark.read.parquet(store)
    assert after.count() == before + n_stored
    assert totals["ok"] + totals["bad"] + totals["pending"] == len(rows)
    n_failed = sum(1 for s in rows.values() if s == "failed")
    lines = [x for p in glob.glob(os.path.join(log, "part-*")) for x in open(p, encoding="utf-8").read().splitlines()]
    assert len(lines) == n_failed
    # A second pass over the same attempts finds the stored pages existing.
    from caselens.operators import ingest

    again = ingest.ingest_status(
        read_table(spark, sf01, "listing"), read_table(spark, sf01, "fetch_attempts"), after)
    assert not [r for r in again.collect() if r.status == "stored"]


def test_compaction_is_atomic_and_idempotent(spark, sf01, tmp_out):
    root = os.path.join(tmp_out, "compact")
    store = read_table(spark, sf01, "page_store")
    jobs.run_compact_page_store(spark, store, root)
    once = files.read_version(spark, root)
    n_files = store.select("source_file").distinct().count()
    assert once.count() == n_files
    jobs.run_compact_page_store(spark, once, root)
    twice = files.read_version(spark, root)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_parse_cases_writes_csv_and_json(spark, sf001, tmp_out):
    csv_path, json_path = os.path.join(tmp_out, "cases_csv"), os.path.join(tmp_out, "cases_json")
    cases = jobs.run_parse_cases(spark, os.path.join(sf001, "page_store.parquet"), csv_path, json_path)
    n = cases.count()
    assert files.read_cases_csv(spark, csv_path).count() == n
    assert spark.read.json(json_path).count() == n


def test_parse_cases_fails_without_pages(spark, tmp_out):
    empty = spark.createDataFrame([], "source_file string, url string, html string, size_bytes long, stored_at timestamp")
    with pytest.raises(ValueError):
        jobs.write_cases(jobs.parse_cases(empty), os.path.join(tmp_out, "c"), os.path.join(tmp_out, "j"))


def test_listings_and_reports_written(spark, sf01, tmp_out):
    jobs.write_listings(queries.build_listing_from_hits(spark, sf01), os.path.join(tmp_out, "listings"))
    assert glob.glob(os.path.join(tmp_out, "listings", "listing", "run_id=*"))
    assert glob.glob(os.path.join(tmp_out, "listings", "preview", "run_id=*"))
    results = jobs.run_analysis(read_table(spark, sf01, "case_export"), os.path.join(tmp_out, "reports"))
    assert len(results) == 8
    assert len(glob.glob(os.path.join(tmp_out, "reports", "*", "part-*.csv"))) == 8
    lines = lambda name: open(glob.glob(os.path.join(tmp_out, "reports", name, "part-*.csv"))[0], encoding="utf-8-sig").read().splitlines()
    causes = results["top_causes"].orderBy("rank").collect()
    assert lines("案由_top10") == ["_案由,件数", *[f"{r.cause},{r.n}" for r in causes]]
    assert lines("胜诉率_按省份")[0] == "_省份,条数,胜诉率均值" and lines("标的支持率汇总")[0] == "指标,值"
    assert [x.split(",")[0] for x in lines("诉请标的额分段")] == ["_诉请", *[r.bucket for r in results["claim_bands"].orderBy("bucket_no").collect()]]
    out = jobs.run_export_cases(spark, read_table(spark, sf01, "case_export"), os.path.join(tmp_out, "export"), os.path.join(tmp_out, "books"), at="2026-04-01 00:00:00")
    assert out.count() == read_table(spark, sf01, "case_export").count()
    csv = [tuple(r) for r in files.read_cases_csv(spark, os.path.join(tmp_out, "export")).collect()]
    books = [[tuple(x or "" for x in row) for row in book] for book in read_workbooks(os.path.join(tmp_out, "books"))]
    assert sorted(row for book in books for row in book[1:]) == sorted(csv) and books[0][0][0] == "案号"


def test_upsert_replaces_rows_by_file(spark):
    from caselens.operators import clean

    cols = ", ".join(f"{c} string" for c in clean.EXPORT_COLUMNS)
    old = spark.createDataFrame([{**{c: "" for c in clean.EXPORT_COLUMNS}, "source_file": f, "cause": "old"} for f in "ab"], cols)
    new = spark.createDataFrame([{**{c: "" for c in clean.EXPORT_COLUMNS}, "source_file": f, "cause": "new"} for f in "bc"], cols)
    got = {r.source_file: r.cause for r in jobs.upsert_cases(old, new).collect()}
    assert got == {"a": "old", "b": "new", "c": "new"}
    twice = {r.source_file: r.cause for r in jobs.upsert_cases(jobs.upsert_cases(old, new), new).collect()}
    assert twice == got
