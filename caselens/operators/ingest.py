"""Page bookkeeping: which listing entries still need a page, which fetch
attempts gave a usable page, and how a fetch batch went.

All of it is joins and aggregates on ``ordinal`` and ``source_file``; only
the advisory content-container check parses HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions.pages import page_has_content
from caselens.functions.text import wall_micros
from caselens.functions.urls import SEARCH_PAGE
from caselens.operators.listing import is_entry, with_url_and_key

MIN_PAGE_CHARS = 500  # a fetched page needs at least this many characters
STUB_BYTES = 500  # a stored page of at most this many bytes is a stub
CHALLENGE_MARK = "waf_text_verify"  # verification pages redirect here

NO_LINK, EXISTING, STORED, FAILED, PENDING = "no_link", "existing", "stored", "failed", "pending"


def attempt_flags(attempts: DataFrame, min_chars: int = MIN_PAGE_CHARS) -> DataFrame:
    """Add too_short, challenge_page and accepted to each attempt row."""
    too_short = F.col("html").isNull() | (F.length("html") < min_chars)
    challenge = F.coalesce(F.col("final_url").contains(CHALLENGE_MARK), F.lit(False))
    return attempts.withColumns(
        {"too_short": too_short, "challenge_page": challenge, "accepted": ~too_short & ~challenge}
    )


def checked_attempts(attempts: DataFrame, min_chars: int = MIN_PAGE_CHARS, **more: Column) -> DataFrame:
    """One row per attempt with its flags, and ``more`` columns, but without
    the page: flags are read off where the page is scanned, so no page body is
    shuffled.  An attempt record delivered twice counts once."""
    flagged = attempt_flags(attempts.withColumn("timed_out", F.col("html").isNull()), min_chars)
    return flagged.withColumns(more).drop("html").dropDuplicates(["attempt_id"])


def flag_fetched_pages(attempts: DataFrame, min_chars: int = MIN_PAGE_CHARS) -> DataFrame:
    """Per attempt: too short, a verification challenge, carrying a content
    container (advisory), and whether the page may be stored."""
    content = F.coalesce(page_has_content(F.col("html")), F.lit(False))
    return checked_attempts(attempts, min_chars, has_content=content).select(
        "attempt_id",
        "ordinal",
        "too_short",
        "challenge_page",
        "has_content",
        "accepted",
    )


def fetch_retry_stats(attempts: DataFrame) -> DataFrame:
    """How attempts fare by attempt number."""
    a = checked_attempts(attempts)
    timeout = F.col("timed_out")
    return (
        a.groupBy("attempt")
        .agg(
            F.count("*").alias("n"),
            F.count_if("accepted").alias("n_accepted"),
            F.count_if("challenge_page").alias("n_challenge"),
            F.count_if(timeout & ~F.col("challenge_page")).alias("n_timeout"),
            F.count_if(F.col("too_short") & ~timeout & ~F.col("challenge_page")).alias("n_short"),
        )
        .withColumn("accept_rate", F.col("n_accepted") / F.col("n"))
    )


def challenge_rate_by_day(attempts: DataFrame) -> DataFrame:
    """Attempts per calendar day of fetching and the share that hit a
    verification challenge; a skewed clock counts on its own day."""
    a = checked_attempts(attempts)
    return (
        a.groupBy(F.to_date("fetched_at").alias("day"))
        .agg(F.count("*").alias("n_attempts"), F.count_if("challenge_page").alias("n_challenge"))
        .withColumn("challenge_rate", F.col("n_challenge") / F.col("n_attempts"))
    )


def fetch_latency_by_entry(attempts: DataFrame) -> DataFrame:
    """Per entry fetched successfully: the attempt number of the first
    accepted attempt and seconds from the earliest attempt to it."""
    a = checked_attempts(attempts)
    per_entry = a.groupBy("ordinal").agg(
        F.min("fetched_at").alias("first_at"),
        F.min(F.when(F.col("accepted"), F.struct("attempt", "fetched_at"))).alias("ok"),
    )
    seconds = F.floor((wall_micros("ok.fetched_at") - wall_micros("first_at")) / 1_000_000)
    return per_entry.filter(F.col("ok").isNotNull()).select(
        "ordinal", F.col("ok.attempt").alias("attempts_needed"), seconds.cast("bigint").alias("seconds_to_success")
    )


def stored_files(page_store: DataFrame) -> DataFrame:
    """Distinct files the store already holds as a full page (over 500 bytes)."""
    return page_store.filter(F.col("size_bytes") > STUB_BYTES).select("source_file").distinct()


def plan_page_fetches(
    listing: DataFrame,
    page_store: DataFrame,
    base: str = SEARCH_PAGE,
    max_items: int = 0,
    skip_existing: bool = True,
) -> DataFrame:
    """The judgment pages still to fetch: url and target file per entry.

    Entries already stored are removed by a left anti join on the file key,
    and of several entries sharing a file the lowest ordinal is kept."""
    entries = listing.filter(F.col("ordinal") <= max_items) if max_items > 0 else listing
    entries = entries.filter(is_entry())
    keyed = with_url_and_key(entries, base).filter(F.col("url").isNotNull())
    if skip_existing:
        keyed = keyed.join(stored_files(page_store), "source_file", "left_anti")
    first = keyed.groupBy("source_file").agg(F.min(F.struct("ordinal", "url")).alias("_e"))
    return first.select(F.col("_e.ordinal").alias("ordinal"), F.col("_e.url").alias("url"), "source_file")


def accepted_pages(attempts: DataFrame) -> DataFrame:
    """Per ordinal with attempts: the usable attempt with the lowest attempt
    number (ties: lowest attempt_id) as ``ok``, NULL when none was usable."""
    a = checked_attempts(attempts)
    return a.groupBy("ordinal").agg(
        F.min(F.when(F.col("accepted"), F.struct("attempt", "attempt_id", "fetched_at"))).alias("ok"),
        F.lit(True).alias("_tried"),
    )


def ingest_batch(
    listing: DataFrame, attempts: DataFrame, page_store: DataFrame, base: str = SEARCH_PAGE
) -> DataFrame:
    """Every object entry of the listing with its status after a fetch batch
    and, for stored entries, the accepted attempt in ``ok``.

    Status, first that applies: no_link (empty link); existing (the store
    already holds a full page for its file, or a lower ordinal with the same
    file is stored in this batch); stored (a usable attempt); failed
    (attempts, none usable); pending (not attempted).

    Entries without a link never enter the joins: their NULL file key would
    hash every one of them into the same partition.
    """
    entries = with_url_and_key(listing.filter(is_entry()), base)
    entries = entries.select("ordinal", "url", "source_file", "list_title")
    linked = entries.filter(F.col("url").isNotNull())
    in_store = stored_files(page_store).withColumn("_in_store", F.lit(True))
    df = linked.join(accepted_pages(attempts), "ordinal", "left").join(in_store, "source_file", "left")
    usable = F.col("ok").isNotNull()
    not_in_store = F.col("_in_store").isNull()
    # Of entries sharing a file not yet in the store, the lowest ordinal with
    # a usable page stores it; higher ordinals then find it existing.
    first_stored = F.min(F.when(usable & not_in_store, F.col("ordinal"))).over(Window.partitionBy("source_file"))
    status = (
        F.when(~not_in_store | (F.col("ordinal") > first_stored), F.lit(EXISTING))
        .when(usable, F.lit(STORED))
        .when(F.coalesce(F.col("_tried"), F.lit(False)), F.lit(FAILED))
        .otherwise(F.lit(PENDING))
    )
    with_status = df.select("ordinal", status.alias("status"), "source_file", "url", "list_title", "ok")
    no_link = entries.filter(F.col("url").isNull()).select(
        "ordinal", F.lit(NO_LINK).alias("status"), "source_file", "url", "list_title",
        F.lit(None).cast(with_status.schema["ok"].dataType).alias("ok"),
    )
    return with_status.unionByName(no_link)


def ingest_status(
    listing: DataFrame, attempts: DataFrame, page_store: DataFrame, base: str = SEARCH_PAGE
) -> DataFrame:
    """ordinal, status, source_file and url of each object entry."""
    return ingest_batch(listing, attempts, page_store, base).select("ordinal", "status", "source_file", "url")


def ingest_totals(status: DataFrame) -> DataFrame:
    """The run summary: ok (existing or stored), bad (no link or failed) and
    pending entries."""
    s = F.col("status")
    return status.agg(
        F.count_if(s.isin(EXISTING, STORED)).alias("ok"),
        F.count_if(s.isin(NO_LINK, FAILED)).alias("bad"),
        F.count_if(s == PENDING).alias("pending"),
    )


def failure_log(batch: DataFrame) -> DataFrame:
    """url and listing title of every failed entry; entries without a link
    are never logged."""
    return batch.filter(F.col("status") == FAILED).select(
        "ordinal", "url", F.coalesce(F.col("list_title"), F.lit("")).alias("list_title")
    )


def new_store_rows(batch: DataFrame, attempts: DataFrame) -> DataFrame:
    """Page-store rows for the entries stored in this batch: the accepted
    page, its UTF-8 size and the time it was fetched.  Only here are page
    bodies joined to the batch."""
    stored = batch.filter(F.col("status") == STORED).select(
        "source_file", "url", F.col("ok.attempt_id").alias("attempt_id"), F.col("ok.fetched_at").alias("stored_at")
    )
    pages = attempt_flags(attempts).filter("accepted").select("attempt_id", "html").dropDuplicates(["attempt_id"])
    return stored.join(pages, "attempt_id").select(
        "source_file", "url", "html", F.octet_length("html").cast("bigint").alias("size_bytes"), "stored_at"
    )


def stale_stub_files(page_store: DataFrame) -> DataFrame:
    """Files whose every stored copy is a stub (500 bytes or less), so their
    pages must be fetched again."""
    latest = F.min(F.struct((-wall_micros("stored_at")).alias("t"), "url"))
    return (
        page_store.groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("size_bytes").alias("max_size_bytes"),
            F.max("stored_at").alias("last_stored_at"),
            latest.alias("_latest"),
        )
        .filter(F.col("max_size_bytes") <= STUB_BYTES)
        .select("source_file", F.col("_latest.url").alias("url"), "n_rows", "max_size_bytes", "last_stored_at")
    )


def store_coverage_by_court(listing: DataFrame, page_store: DataFrame, base: str = SEARCH_PAGE) -> DataFrame:
    """Per court, linked entries and how many already have a full stored page."""
    from caselens.functions.text import strip

    entries = listing.withColumn("court", strip(F.col("court"))).filter(F.col("court") != "")
    keyed = with_url_and_key(entries, base).filter(F.col("url").isNotNull())
    covered = stored_files(page_store).withColumn("_covered", F.lit(True))
    df = keyed.join(covered, "source_file", "left")
    return (
        df.groupBy("court")
        .agg(F.count("*").alias("n_linked"), F.count_if(F.coalesce("_covered", F.lit(False))).alias("n_covered"))
        .withColumn("coverage", F.col("n_covered") / F.col("n_linked"))
    )


# -- reference SQL (DuckDB) ----------------------------------------------------
_ATTEMPTS_SQL = """
SELECT DISTINCT ON (attempt_id) *,
  (html IS NULL OR length(html) < 500) AS too_short,
  coalesce(contains(final_url, 'waf_text_verify'), false) AS challenge_page
FROM fetch_attempts ORDER BY attempt_id
"""

FETCH_RETRY_STATS_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL})
SELECT attempt, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE NOT too_short AND NOT challenge_page) AS BIGINT) AS n_accepted,
  CAST(count(*) FILTER (WHERE challenge_page) AS BIGINT) AS n_challenge,
  CAST(count(*) FILTER (WHERE html IS NULL AND NOT challenge_page) AS BIGINT) AS n_timeout,
  CAST(count(*) FILTER (WHERE too_short AND html IS NOT NULL AND NOT challenge_page) AS BIGINT) AS n_short,
  count(*) FILTER (WHERE NOT too_short AND NOT challenge_page) / count(*) AS accept_rate
FROM a GROUP BY attempt
"""

CHALLENGE_RATE_BY_DAY_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL})
SELECT CAST(fetched_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_attempts,
  CAST(count(*) FILTER (WHERE challenge_page) AS BIGINT) AS n_challenge,
  count(*) FILTER (WHERE challenge_page) / count(*) AS challenge_rate
FROM a GROUP BY 1
"""

FETCH_LATENCY_BY_ENTRY_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
ok AS (SELECT ordinal, arg_min(attempt, attempt) AS attempts_needed, arg_min(fetched_at, attempt) AS ok_at
       FROM a WHERE NOT too_short AND NOT challenge_page GROUP BY ordinal),
f AS (SELECT ordinal, min(fetched_at) AS first_at FROM a GROUP BY ordinal)
SELECT ok.ordinal, CAST(attempts_needed AS INTEGER) AS attempts_needed,
       CAST(epoch(ok_at) - epoch(first_at) AS BIGINT) AS seconds_to_success
FROM ok JOIN f USING (ordinal)
"""

STALE_STUB_FILES_SQL = """
SELECT source_file, arg_min(url, (-epoch_us(stored_at), url)) AS url, CAST(count(*) AS BIGINT) AS n_rows,
       max(size_bytes) AS max_size_bytes, max(stored_at) AS last_stored_at
FROM page_store GROUP BY source_file HAVING max(size_bytes) <= 500
"""


def fetch_backlog_by_court(listing: DataFrame, page_store: DataFrame, base: str = SEARCH_PAGE) -> DataFrame:
    """Per stripped court (blank courts as (空)), the judgment pages still to
    fetch according to the fetch plan, to decide where fetching effort goes.
    The plan keeps one entry per file, so a judgment listed twice counts
    once."""
    from caselens.functions.text import strip

    plan = plan_page_fetches(listing, page_store, base)
    court = strip(F.col("court"))
    courts = listing.select("ordinal", F.when(court.isNull() | (court == ""), F.lit("(空)")).otherwise(court).alias("court"))
    return plan.join(courts, "ordinal").groupBy("court").agg(F.count("*").alias("n_to_fetch"))
