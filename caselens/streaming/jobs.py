"""Incremental jobs on Structured Streaming.

Tables that grow by appended files are read as file streams and processed
with ``trigger(availableNow=True)``: each run takes every file not yet seen,
then stops, and a checkpoint kept beside the output lets the next run resume
exactly where this one ended.

Keyed results are written as an update log: every micro-batch writes the
keys it changed into its own ``batch=<id>`` folder, replacing that folder if
the batch is replayed after a failure, so a restart never double counts.
The current result is the latest row per key across the log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import rules as R
from caselens.functions.text import main_text
from caselens.operators import ingest, listing
from caselens.operators.documents import parse_documents
from caselens.plans.jobs import CASE_SCHEMA, cases_from_documents
from caselens.session import hadoop_fs
from caselens.sources.tables import table_path

BATCH_COL = "batch"
MIN_PAGE_CHARS = ingest.MIN_PAGE_CHARS


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream.  A table stored as one file is streamed
    from its folder with a file-name filter, as file sources need a folder."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _write_batch(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH_COL}={batch_id}")

    return sink


def run_update_log(updates: DataFrame, out_dir: str, checkpoint: str | None = None) -> None:
    """Run a streaming aggregation in update mode until all available input
    is processed, logging each batch's changed keys under ``out_dir``."""
    ckpt = checkpoint or f"{out_dir.rstrip('/')}/_checkpoint"
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


SNAPSHOTS = "_snapshots"  # ignored by partition discovery of the log folder
SNAPSHOT_EVERY = 20  # batches logged after the newest snapshot before a new one


def _batch_ids(spark: SparkSession, out_dir: str) -> list[int]:
    fs, jout = hadoop_fs(spark, out_dir.rstrip("/"))
    if not fs.exists(jout):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jout)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH_COL}="))


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    fs, jsnap = hadoop_fs(spark, f"{out_dir.rstrip('/')}/{SNAPSHOTS}")
    if not fs.exists(jsnap):
        return None
    done = [st.getPath().getName() for st in fs.listStatus(jsnap)]
    ids = [int(n) for n in done if n.isdigit() and fs.exists(hadoop_fs(spark, f"{out_dir.rstrip('/')}/{SNAPSHOTS}/{n}/_SUCCESS")[1])]
    return max(ids) if ids else None


def has_batches(spark: SparkSession, out_dir: str) -> bool:
    return bool(_batch_ids(spark, out_dir))


def _log_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the newest snapshot and of every batch logged after it."""
    out = out_dir.rstrip("/")
    log = spark.read.parquet(out)
    snap = _latest_snapshot(spark, out)
    if snap is None:
        return log
    later = log.filter(F.col(BATCH_COL) > snap)
    return spark.read.parquet(f"{out}/{SNAPSHOTS}/{snap}").select(*later.columns).unionByName(later)


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH_COL, *values)).alias("_v"))
    return latest.select(*keys, F.col(f"_v.{BATCH_COL}").alias(BATCH_COL), *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_update_log(spark: SparkSession, out_dir: str, keys: list[str]) -> int | None:
    """Write the current row per key as a snapshot labelled with the newest
    batch id.  Readers then read that snapshot and only the batches after
    it; no logged batch is removed."""
    ids = _batch_ids(spark, out_dir)
    if not ids:
        return None
    newest = ids[-1]
    rows = _log_rows(spark, out_dir).filter(F.col(BATCH_COL) <= newest)
    _latest_per_key(rows, keys).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{SNAPSHOTS}/{newest}")
    return newest


def read_update_log(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current value per key: the row from the latest batch.  ``schema``
    describes the log rows for a run that saw no input.  Once more than
    SNAPSHOT_EVERY batches follow the newest snapshot, a new one is taken."""
    ids = _batch_ids(spark, out_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    snap = _latest_snapshot(spark, out_dir)
    if len([b for b in ids if snap is None or b > snap]) > SNAPSHOT_EVERY:
        compact_update_log(spark, out_dir, keys)
    return _latest_per_key(_log_rows(spark, out_dir), keys).drop(BATCH_COL)


# -- running outcome counts ----------------------------------------------------
def outcome_count_updates(corpus_stream: DataFrame) -> DataFrame:
    return corpus_stream.groupBy(R.outcome(main_text("text")).alias("outcome")).agg(F.count("*").alias("n"))


def stream_outcome_counts(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Keep running counts of outcome labels as judgments arrive."""
    run_update_log(outcome_count_updates(stream_table(spark, folder, "corpus", max_files_per_trigger)), out_dir)
    return read_update_log(spark, out_dir, ["outcome"], "outcome string, n bigint")


# -- fetch state per listing entry ---------------------------------------------
def fetch_status_updates(attempt_stream: DataFrame) -> DataFrame:
    """Per ordinal: distinct attempts, success, last attempt and first
    success time.  A re-delivered record is dropped by the dedupe state on
    attempt_id whenever it arrives; late records still count because every
    aggregate is order-free."""
    a = ingest.checked_attempts(attempt_stream)
    return a.groupBy("ordinal").agg(
        F.count("*").alias("n_attempts"),
        F.max(F.col("accepted").cast("int")).alias("_ok"),
        F.max(F.struct("attempt", "attempt_id", "fetched_at")).alias("_last"),
        F.min(F.when(F.col("accepted"), F.col("fetched_at"))).alias("first_success_at"),
    )


def stream_fetch_status(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger=None) -> DataFrame:
    updates = fetch_status_updates(stream_table(spark, folder, "fetch_attempts", max_files_per_trigger))
    run_update_log(updates, out_dir)
    state = read_update_log(
        spark, out_dir, ["ordinal"],
        "ordinal bigint, n_attempts bigint, _ok int, "
        "_last struct<attempt: int, attempt_id: bigint, fetched_at: timestamp_ntz>, first_success_at timestamp_ntz",
    )
    return state.select(
        "ordinal",
        "n_attempts",
        (F.col("_ok") == 1).alias("succeeded"),
        F.col("_last.attempt").alias("last_attempt"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        "first_success_at",
    )


# -- listing dedupe ----------------------------------------------------------------
def listing_dedupe_updates(hit_stream: DataFrame) -> DataFrame:
    """Per run and dedupe key, the row with the smallest (page_no, row_no)
    so far, even when it arrives after a later copy."""
    fields = listing.listing_fields(hit_stream).withColumn("_key", listing.dedupe_key())
    return fields.groupBy("run_id", "_key").agg(
        F.min(F.struct("page_no", "row_no", *listing.LISTING_FIELDS)).alias("_first")
    )


def stream_listing_dedupe(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger=None) -> DataFrame:
    run_update_log(listing_dedupe_updates(stream_table(spark, folder, "hits", max_files_per_trigger)), out_dir)
    state = read_update_log(
        spark, out_dir, ["run_id", "_key"],
        "run_id bigint, _key string, _first struct<page_no: int, row_no: int, case_no: string, court: string, "
        "judgment_date: string, list_title: string, link: string>",
    )
    return state.select(
        "run_id", *[F.col(f"_first.{c}").alias(c) for c in ("page_no", "row_no", *listing.LISTING_FIELDS)]
    )


# -- incremental parsing ---------------------------------------------------------
def admitted(pages: DataFrame, min_chars: int = MIN_PAGE_CHARS) -> DataFrame:
    """Pages long enough and not a verification challenge."""
    return pages.filter((F.length("html") >= min_chars) & ~F.col("url").contains(ingest.CHALLENGE_MARK))


def first_arrivals(pages: DataFrame) -> DataFrame:
    """Per file, the first admitted row in arrival order (stored_at, then
    the larger copy) within one batch."""
    best = F.min(F.struct(
        F.col("stored_at").alias("t"), (-F.col("size_bytes")).alias("s"), "html", "url"
    )).alias("_p")
    return pages.groupBy("source_file").agg(best).select("source_file", F.col("_p.html").alias("html"))


def _parse_new_pages(out_dir: str):
    out = out_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = first_arrivals(batch)
        if has_batches(spark, out):
            seen = spark.read.parquet(out).filter(F.col(BATCH_COL) != batch_id).select("source_file")
            candidates = candidates.join(seen, "source_file", "left_anti")
        cases = cases_from_documents(parse_documents(candidates))
        cases.write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}")

    return sink


def parse_cases_incremental(
    spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse pages as they arrive in the store, once per file: each batch
    keeps its first admitted row per file, drops files parsed in earlier
    batches (a left anti join against the case table) and appends the rest.
    State lives in the output itself, so it does not grow in memory."""
    pages = admitted(stream_table(spark, folder, "page_store", max_files_per_trigger))
    query = (
        pages.writeStream.foreachBatch(_parse_new_pages(out_dir))
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not has_batches(spark, out_dir):
        return spark.createDataFrame([], CASE_SCHEMA)
    return spark.read.parquet(out_dir).drop(BATCH_COL)
