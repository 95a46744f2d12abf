"""Stored judgment pages to documents: main text and labelled metadata.

The page store may hold several rows per file (a short verification stub and
a later full page); readers use the largest copy.  Pages are parsed where they
are read, by one Arrow UDF pass that returns a struct, and the copy is chosen
among the results, so page bodies stay out of every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.pages import stream_page, stream_whole_page
from caselens.functions.text import DOCKET_PATTERN, wall_micros


def copy_rank(size_bytes="size_bytes", stored_at="stored_at"):
    """Sort key under which the smallest value is the copy readers use:
    largest size, then latest storage time."""
    return F.struct(
        (-F.col(size_bytes)).alias("neg_size"),
        (-wall_micros(stored_at)).alias("neg_time"),
    )


def readable_pages(page_store: DataFrame, tie_on_html: bool = False) -> DataFrame:
    """One row per source_file: its row with the largest size_bytes (ties: the
    latest stored_at, then the smallest html when ``tie_on_html``).

    An aggregate rather than a window: partial aggregation collapses repeated
    copies before the shuffle, and a file with many copies does not become
    one oversized sort.
    """
    cols = ["source_file", "url", "html", "size_bytes", "stored_at"]
    best = F.min(
        F.struct(
            copy_rank().alias("rank"),
            (F.col("html") if tie_on_html else F.lit(None).cast("string")).alias("tie"),
            *[F.col(c) for c in cols[1:]],
        )
    ).alias("best")
    return page_store.groupBy("source_file").agg(best).select(
        "source_file", *[F.col(f"best.{c}").alias(c) for c in cols[1:]]
    )


def parse_documents(pages: DataFrame, keep=("source_file",), whole: bool = False) -> DataFrame:
    """Parse each page once: ``keep`` columns plus text, case_no (with the
    fallback to the first docket number in the main text), cause, court,
    title and parse_error.  Absent values are empty strings.  ``whole`` adds
    ``page_text``, the text of the whole page."""
    parsed = pages.select(*keep, (stream_whole_page if whole else stream_page)(F.col("html")).alias("doc"))
    doc_no = F.col("doc.case_no")
    fallback = F.regexp_extract(F.col("doc.text"), DOCKET_PATTERN, 0)
    return parsed.select(
        *keep,
        F.col("doc.text").alias("text"),
        F.when(F.col("doc.parse_error").isNull(), F.when(doc_no != "", doc_no).otherwise(fallback)).alias("case_no"),
        F.col("doc.cause").alias("cause"),
        F.col("doc.court").alias("court"),
        F.col("doc.title").alias("title"),
        F.col("doc.parse_error").alias("parse_error"),
        *([F.col("doc.page_text").alias("page_text")] if whole else []),
    )


def parsed_store(page_store: DataFrame, *keep: str, whole: bool = False) -> DataFrame:
    """Every stored copy parsed, with its ``copy_rank`` and the columns ``keep``."""
    ranked = page_store.select("source_file", *keep, "html", copy_rank().alias("copy_rank"))
    return parse_documents(ranked, keep=("source_file", *keep, "copy_rank"), whole=whole)


def of_readable_copy(rows: DataFrame) -> DataFrame:
    """One row per source_file: what was read from the copy that readers use.
    Copies of equal ``copy_rank`` give the smallest values."""
    others = [c for c in rows.columns if c not in ("source_file", "copy_rank")]
    best = rows.groupBy("source_file").agg(F.min(F.struct("copy_rank", *others)).alias("best"))
    return best.select(*["source_file" if c == "source_file" else F.col(f"best.{c}").alias(c) for c in rows.columns if c != "copy_rank"])


def extract_main_text(page_store: DataFrame) -> DataFrame:
    """source_file and the text of its page's first content container."""
    docs = parsed_store(page_store)
    return of_readable_copy(docs.select("source_file", "copy_rank", F.coalesce("text", F.lit("")).alias("text")))


def extract_page_metadata(page_store: DataFrame) -> DataFrame:
    """source_file with docket number, cause, court and title of its page."""
    fields = [F.coalesce(c, F.lit("")).alias(c) for c in ("case_no", "cause", "court", "title")]
    return of_readable_copy(parsed_store(page_store).select("source_file", "copy_rank", *fields))


def case_number_collisions(page_store: DataFrame) -> DataFrame:
    """Docket numbers that two or more stored files claim, with the files."""
    meta = extract_page_metadata(page_store).filter(F.col("case_no") != "")
    return (
        meta.groupBy("case_no")
        .agg(F.count("*").alias("n_files"), F.sort_array(F.collect_list("source_file")).alias("files"))
        .filter(F.col("n_files") >= 2)
    )
