"""Fetch bookkeeping on rows with known answers, and its totals on whole tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from caselens.plans import queries

LISTING = "ordinal long, case_no string, court string, judgment_date string, list_title string, link string"
ATTEMPTS = "attempt_id long, ordinal long, attempt int, url string, final_url string, fetched_at timestamp, html string"
STORE = "source_file string, url string, html string, size_bytes long, stored_at timestamp"


def test_each_entry_has_one_status(spark):
    # Made up for the test: one entry for each way a fetch can go.
    from caselens.operators import ingest

    at, page = pd.Timestamp("2026-03-01").to_pydatetime(), "x" * 600
    entries = {"A/1": "/d?docId=1", "B": "/d?docId=2", "C": "/d?docId=3", "D": "/d?docId=4", "E": " ", "B ": "/d?docId=5", "F": "/d?docId=6"}
    listing = spark.createDataFrame([(i, c, None, None, None, x) for i, (c, x) in enumerate(entries.items(), 1)], LISTING)
    attempts = spark.createDataFrame(
        [(1, 2, 1, "u", "https://x", at, page), (2, 3, 1, "u", None, at, None), (3, 6, 1, "u", "https://x", at, page),
         (4, 7, 1, "u", "https://x/waf_text_verify", at, page)], ATTEMPTS)
    store = spark.createDataFrame([("A_1.html", "u", page, 600, at), ("D.html", "u", "", 0, at)], STORE)
    got = {r.ordinal: (r.status, r.source_file) for r in ingest.ingest_status(listing, attempts, store).collect()}
    assert got == {1: ("existing", "A_1.html"), 2: ("stored", "B.html"), 3: ("failed", "C.html"), 4: ("pending", "D.html"),
                   5: ("no_link", None), 6: ("existing", "B.html"), 7: ("failed", "F.html")}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_totals_and_log_follow_the_statuses(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    status = queries.ingest_status(spark, folder).toPandas()
    totals = queries.ingest_totals(spark, folder).first()
    assert totals.ok + totals.bad + totals.pending == len(status)
    failed = {r.ordinal for r in queries.failure_log(spark, folder).collect()}
    assert failed == set(status.ordinal[status.status == "failed"])


def test_flags_boundaries(spark):
    from caselens.operators.ingest import flag_fetched_pages

    body = "<div id='content'>" + "x" * 600 + "</div>"
    rows = [
        (1, 1, 1, "u", "https://x/ok", "y" * 499),
        (2, 1, 2, "u", "https://x/ok", "y" * 500),
        (3, 2, 1, "u", "https://x/waf_text_verify?a", body),
        (4, 3, 1, "u", None, None),
        (5, 4, 1, "u", "https://x", body),
        (5, 4, 1, "u", "https://x", body),
    ]
    df = spark.createDataFrame(rows, "attempt_id long, ordinal long, attempt int, url string, final_url string, html string")
    got = {r.attempt_id: r for r in flag_fetched_pages(df).collect()}
    assert len(got) == 5
    assert got[1].too_short and not got[1].accepted
    assert not got[2].too_short and got[2].accepted and not got[2].has_content
    assert got[3].challenge_page and not got[3].accepted and got[3].has_content
    assert got[4].too_short and not got[4].challenge_page and not got[4].has_content
    assert got[5].accepted and got[5].has_content


def test_stub_sizes(spark):
    from caselens.operators.ingest import plan_page_fetches, stale_stub_files

    ts = pd.Timestamp("2026-03-01").to_pydatetime()
    store = spark.createDataFrame(
        [("A_1.html", "u", "h", 500, ts), ("B_1.html", "u", "h", 501, ts), ("C_1.html", "u1", "", 0, ts)],
        "source_file string, url string, html string, size_bytes long, stored_at timestamp",
    )
    lst = spark.createDataFrame(
        [(1, "A/1", None, None, None, "/d?docId=1"), (2, "B/1", None, None, None, "/d?docId=2")],
        "ordinal long, case_no string, court string, judgment_date string, list_title string, link string",
    )
    planned = [r.source_file for r in plan_page_fetches(lst, store).collect()]
    assert planned == ["A_1.html"]
    stale = sorted(r.source_file for r in stale_stub_files(store).collect())
    assert stale == ["A_1.html", "C_1.html"]


def test_latency_uses_wall_clock_across_daylight_saving(spark):
    import datetime as dt

    from caselens.operators.ingest import fetch_latency_by_entry

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        page = "<div id='content'>" + "x" * 600 + "</div>"
        rows = [(1, 7, 1, "u", None, dt.datetime(2026, 3, 8, 1, 30), None),
                (2, 7, 2, "u", "https://x", dt.datetime(2026, 3, 8, 3, 30), page)]
        df = spark.createDataFrame(
            rows, "attempt_id long, ordinal long, attempt int, url string, final_url string, fetched_at timestamp_ntz, html string")
        r = fetch_latency_by_entry(df).first()
        assert (r.attempts_needed, r.seconds_to_success) == (2, 7200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fetch_backlog_by_court(spark, sf01):
    lst = pd.read_parquet(os.path.join(sf01, "listing.parquet"))
    plan = {r.ordinal for r in queries.plan_page_fetches(spark, sf01).collect()}
    courts = lst.set_index("ordinal").court
    want = {}
    for o in plan:
        c = courts[o]
        c = c.strip() if isinstance(c, str) else ""
        c = c or "(空)"
        want[c] = want.get(c, 0) + 1
    got = {r.court: r.n_to_fetch for r in queries.fetch_backlog_by_court(spark, sf01).collect()}
    assert got == want
