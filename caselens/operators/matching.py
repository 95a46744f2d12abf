"""Pages matched with the search listing: facts that a page lacks are taken
from its listing entries, and pages saved by hand find their place in the
page store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions import rules as R
from caselens.functions.pages import stream_page
from caselens.functions.text import DOCKET_PATTERN, blank_to_null, strip
from caselens.functions.urls import SEARCH_PAGE, case_file_name, resolve_url
from caselens.operators.documents import of_readable_copy, parsed_store
from caselens.operators.ingest import stored_files
from caselens.session import stored

# Shorter pages hold no judgment.
LEAST_CHARACTERS = 500


def _first_listed(value: Column) -> Column:
    """The value of the entry with the lowest ordinal that has one."""
    return F.min(F.when(value.isNotNull(), F.struct("ordinal", value.alias("value"))))["value"]


def complete_case_table(page_store: DataFrame, listing: DataFrame, base: str = SEARCH_PAGE) -> DataFrame:
    """Docket number, court and judgment date of every stored file, each from
    its page or else from the listing entries with the page's URL, with where
    it comes from.  What a page says itself is never changed."""
    pages = parsed_store(page_store, "url")
    pages = of_readable_copy(pages.select("source_file", "copy_rank", "url", blank_to_null("case_no").alias("case_no"), blank_to_null("court").alias("court"), R.judgment_date(F.col("text")).alias("date")))
    day = strip("judgment_date")
    # One row for each URL before the join, so a page listed many times costs no more.
    entries = listing.withColumn("url", resolve_url(F.col("link"), base)).filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.count("*").alias("n"), _first_listed(blank_to_null(strip("case_no"))).alias("listed_case_no"), _first_listed(blank_to_null(strip("court"))).alias("listed_court"),
        _first_listed(F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(day, "yyyy-MM-dd"))).alias("listed_date"))
    both = pages.join(entries, "url", "left")
    source = lambda c: F.when(F.col(c).isNotNull(), "page").when(F.col(f"listed_{c}").isNotNull(), "listing").alias(f"{c}_from")
    value = lambda c: F.coalesce(c, f"listed_{c}")
    return both.select(
        "source_file", value("case_no").alias("case_no"), value("court").alias("court"), R.province(value("court")).alias("province"), value("date").alias("judgment_date"),
        source("case_no"), source("court"), source("date"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_entries"))


def match_saved_pages(saved_pages: DataFrame, listing: DataFrame, page_store: DataFrame) -> DataFrame:
    """What becomes of each page that was saved by hand: ``saved_file``,
    ``status``, ``case_no``, ``ordinal`` and ``target_file``.

    A page is unusable if it can't be parsed or is too short, and otherwise
    found in the listing by docket number.  Of several pages for one file that
    the store lacks, the largest is adopted."""
    page = saved_pages.select("source_file", "size_bytes", (F.length("html") < LEAST_CHARACTERS).alias("short"), stream_page(F.col("html")).alias("page"))
    number = F.when(F.col("page.case_no") != "", F.col("page.case_no")).otherwise(F.regexp_extract("page.text", DOCKET_PATTERN, 0))
    usable = F.col("page.parse_error").isNull() & ~F.col("short")
    page = stored(page.select("source_file", "size_bytes", usable.alias("usable"), F.when(usable, blank_to_null(strip(number))).alias("case_no")), "saved-pages")
    listed = listing.groupBy(strip("case_no").alias("case_no")).agg(F.min("ordinal").alias("ordinal"))
    target = F.when(F.col("ordinal").isNotNull(), case_file_name(F.col("case_no")))
    page = page.join(listed, "case_no", "left").withColumn("target_file", target)
    held = stored_files(page_store).select(F.col("source_file").alias("target_file"), F.lit(True).alias("held"))
    page = page.join(held, "target_file", "left")
    open_ = page.filter(F.col("target_file").isNotNull() & F.col("held").isNull())
    best = open_.groupBy("target_file").agg(F.min(F.struct(-F.col("size_bytes"), "source_file"))["source_file"].alias("best"))
    status = (
        F.when(~F.col("usable"), "unusable").when(F.col("case_no").isNull(), "no_case_no").when(F.col("ordinal").isNull(), "not_listed")
        .when(F.col("held"), "existing").when(F.col("source_file") != F.col("best"), "duplicate").otherwise("adopted"))
    return page.join(best, "target_file", "left").select(F.col("source_file").alias("saved_file"), status.alias("status"), "case_no", "ordinal", "target_file")


def adopted_pages(matches: DataFrame, saved_pages: DataFrame, listing: DataFrame, base: str = SEARCH_PAGE) -> DataFrame:
    """Page-store rows for the adopted pages, with the URL of their listing
    entry (empty if it has no link)."""
    links = listing.select("ordinal", F.coalesce(resolve_url(F.col("link"), base), F.lit("")).alias("url"))
    adopted = matches.filter(F.col("status") == "adopted").join(links, "ordinal").select(F.col("saved_file").alias("source_file"), "target_file", "url")
    return saved_pages.join(adopted, "source_file").select(F.col("target_file").alias("source_file"), "url", "html", "size_bytes", "stored_at")
