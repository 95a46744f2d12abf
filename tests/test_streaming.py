"""Incremental jobs equal their batch counterparts, however the input is
split into files, and a rerun with no new files adds nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from caselens.plans import queries
from caselens.streaming import jobs as streams


def _split_copy(data_root, names, out, parts=3):
    """Copy tables into ``out`` as folders of several files, so streams see
    several micro-batches."""
    for name in names:
        table = pq.read_table(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
        folder = os.path.join(out, f"{name}.parquet")
        os.makedirs(folder)
        step = (table.num_rows + parts - 1) // parts
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))


@pytest.fixture(scope="module")
def split_dir(data_root):
    import tempfile

    out = tempfile.mkdtemp(prefix="caselens-split-")
    _split_copy(data_root, ["corpus", "fetch_attempts", "hits", "page_store"], out)
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_outcome_counts(spark, split_dir, tmp_out):
    out = os.path.join(tmp_out, "oc")
    got = streams.stream_outcome_counts(spark, split_dir, out, max_files_per_trigger=1)
    want = queries.outcome_labels(spark, split_dir).groupBy("outcome").count()
    assert _rows(got) == _rows(want)
    again = streams.stream_outcome_counts(spark, split_dir, out, max_files_per_trigger=1)
    assert _rows(again) == _rows(want)


def test_fetch_status(spark, split_dir, tmp_out):
    from pyspark.sql import functions as F

    got = streams.stream_fetch_status(spark, split_dir, os.path.join(tmp_out, "fs"), max_files_per_trigger=1)
    flags = queries.flag_fetched_pages(spark, split_dir)
    att = spark.read.parquet(os.path.join(split_dir, "fetch_attempts.parquet")).dropDuplicates(["attempt_id"])
    a = att.join(flags.select("attempt_id", "accepted"), "attempt_id")
    want = a.groupBy("ordinal").agg(
        F.count("*").alias("n_attempts"),
        F.max("accepted").alias("succeeded"),
        F.max("attempt").alias("last_attempt"),
        F.max(F.struct("attempt", "attempt_id", "fetched_at")).getField("fetched_at").alias("last_fetched_at"),
        F.min(F.when(F.col("accepted"), F.col("fetched_at"))).alias("first_success_at"),
    )
    assert _rows(got) == _rows(want)


def test_listing_dedupe(spark, split_dir, tmp_out):
    got = streams.stream_listing_dedupe(spark, split_dir, os.path.join(tmp_out, "ld"), max_files_per_trigger=1)
    want = queries.dedupe_listing(spark, split_dir).drop("ordinal")
    assert _rows(got) == _rows(want)


def test_parse_cases_incremental(spark, split_dir, tmp_out):
    from pyspark.sql import functions as F

    from caselens.operators.documents import parse_documents
    from caselens.plans.jobs import cases_from_documents

    out = os.path.join(tmp_out, "pc")
    got = streams.parse_cases_incremental(spark, split_dir, out, max_files_per_trigger=1)
    store = spark.read.parquet(os.path.join(split_dir, "page_store.parquet"))
    admitted = streams.admitted(store)
    # One batch: arrival order is stored_at, ties by the larger copy.
    first = admitted.groupBy("source_file").agg(
        F.min(F.struct("stored_at", (-F.col("size_bytes")).alias("s"), "html")).alias("p")
    ).select("source_file", F.col("p.html").alias("html"))
    want = cases_from_documents(parse_documents(first))
    got_rows = _rows(got)
    assert len({r[13] for r in got_rows}) == len(got_rows)
    assert got_rows == _rows(want)
    rerun = streams.parse_cases_incremental(spark, split_dir, out, max_files_per_trigger=1)
    assert rerun.count() == len(got_rows)


def test_update_log_snapshot_keeps_results(spark, split_dir, tmp_out):
    out = os.path.join(tmp_out, "snap")
    first = streams.stream_outcome_counts(spark, split_dir, out, max_files_per_trigger=1)
    want = _rows(first)
    assert streams.compact_update_log(spark, out, ["outcome"]) is not None
    after = streams.read_update_log(spark, out, ["outcome"], "outcome string, n bigint")
    assert _rows(after) == want
    assert os.path.isdir(os.path.join(out, "_snapshots"))
