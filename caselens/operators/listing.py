"""Search listings: hit fields, page limits, first-wins dedupe, numbering,
links, file keys and listing reports.

A crawl run captures result rows page by page; the same judgment recurs on
later pages.  Crawl order, ``(page_no, row_no)``, decides which copy survives
and gives the survivors their ordinals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions import rules as R
from caselens.functions.pages import result_page_links
from caselens.functions.text import strip
from caselens.functions.urls import SEARCH_PAGE, SITE_ORIGIN, file_key, resolve_url
from caselens.operators.common import any_of, with_total
from caselens.session import stored

LISTING_FIELDS = ("case_no", "court", "judgment_date", "list_title", "link")

# A docket number inside free cell text: bracketed year, then the shortest run
# up to 号 on one line.
CELL_DOCKET_PATTERN = r"(?U)(?d)[（(]\d{4}[）)].*?号"
DATE_PATTERN = r"(?U)\d{4}-\d{2}-\d{2}"
COURT_CELL_MAX = 120


# -- hits ------------------------------------------------------------------
def limit_result_pages(hits: DataFrame, max_pages: int = 1) -> DataFrame:
    """Keep the first ``max_pages`` result pages of each run (at least one),
    before any dedupe.  A plain filter, pushed into the scan."""
    return hits.filter(F.col("page_no") <= max(1, int(max_pages)))


def listing_fields(hits: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Find docket number, court and date among each hit's unlabelled cells.

    Cells arrive in varying order, a docket number may be split over two
    cells, and a court cell may be page furniture.  Root-relative links get
    the site origin; ``../`` links are left for ``resolve_links``.
    """
    cells = F.transform(F.coalesce(F.col("cells"), F.array().cast("array<string>")), lambda c: strip(c))
    title = F.coalesce(strip(F.col("link_text")), F.lit(""))
    joined = F.concat_ws(" ", F.array_join(cells, " "), title)
    spanning = strip(F.regexp_extract(joined, CELL_DOCKET_PATTERN, 0))
    cell_no = F.get(F.filter(cells, lambda c: c.contains("号") & c.rlike(r"(?U)\d")), 0)
    court = F.get(F.filter(cells, lambda c: c.contains("法院") & (F.length(c) < COURT_CELL_MAX)), 0)
    date = F.get(
        F.filter(F.transform(cells, lambda c: F.regexp_extract(c, DATE_PATTERN, 0)), lambda d: d != ""), 0
    )
    href = F.coalesce(F.col("href"), F.lit(""))
    link = F.when(href.startswith("/"), F.concat(F.lit(origin), href)).otherwise(href)
    return hits.select(
        "run_id",
        "page_no",
        "row_no",
        F.when(spanning != "", spanning).otherwise(F.coalesce(cell_no, F.lit(""))).alias("case_no"),
        F.coalesce(court, F.lit("")).alias("court"),
        F.coalesce(date, F.lit("")).alias("judgment_date"),
        title.alias("list_title"),
        link.alias("link"),
    )


def dedupe_key() -> F.Column:
    """Case numbers, links and titles share one key space; when the chosen
    value is empty the whole five-field tuple is the key, so blank rows
    collapse to one and a whitespace-only link hides the title."""
    cn = strip(F.col("case_no"))
    chosen = (
        F.when(cn != "", cn)
        .when(F.col("link") != "", strip(F.col("link")))
        .otherwise(strip(F.col("list_title")))
    )
    whole = F.to_json(F.array(*[F.col(c) for c in LISTING_FIELDS]))
    return F.when(chosen != "", F.concat(F.lit("k:"), chosen)).otherwise(F.concat(F.lit("t:"), whole))


def first_per_key(fields: DataFrame) -> DataFrame:
    """Within each run, the first row per dedupe key in (page_no, row_no)
    order.  An aggregate with ``min`` over a struct led by the crawl position:
    partial aggregation collapses repeats before the shuffle, so a key that
    holds a third of all rows costs no more than any other."""
    keyed = fields.withColumn("_key", dedupe_key())
    best = F.min(F.struct("page_no", "row_no", *LISTING_FIELDS)).alias("_first")
    return keyed.groupBy("run_id", "_key").agg(best).select(
        "run_id", *[F.col(f"_first.{c}").alias(c) for c in ("page_no", "row_no", *LISTING_FIELDS)]
    )


def number_in_crawl_order(rows: DataFrame) -> DataFrame:
    """Add ``ordinal``: 1-based rank per run in (page_no, row_no) order.

    No global window: survivors are counted per result page, a running sum
    over the much smaller per-page table gives each page's offset, and the
    rank within a page (a few dozen rows) is added to it.
    """
    per_page = rows.groupBy("run_id", "page_no").agg(F.count("*").alias("_n"))
    run_order = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.select(
        "run_id", "page_no", F.coalesce(F.sum("_n").over(run_order), F.lit(0)).alias("_offset")
    )
    in_page = Window.partitionBy("run_id", "page_no").orderBy("row_no")
    return (
        rows.withColumn("_rank", F.row_number().over(in_page))
        .join(offsets, ["run_id", "page_no"])
        .withColumn("ordinal", (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_offset", "_rank")
    )


def dedupe_listing(hits: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Every run's hits, all pages, first occurrence per key, numbered."""
    # Numbering reads the survivors twice, so they are written once.
    survivors = stored(first_per_key(listing_fields(hits, origin)), "listing")
    return number_in_crawl_order(survivors).select(
        "run_id", "ordinal", "page_no", "row_no", *LISTING_FIELDS
    )


def build_listing(hits: DataFrame, max_pages: int = 1, origin: str = SITE_ORIGIN) -> DataFrame:
    """Each run's deduplicated, numbered listing from its first pages."""
    return dedupe_listing(limit_result_pages(hits, max_pages), origin).select(
        "run_id", "ordinal", *LISTING_FIELDS
    )


# -- result pages ------------------------------------------------------------
def latest_result_pages(result_pages: DataFrame) -> DataFrame:
    """One copy per (run_id, page_no): identical saves count once, and of
    differing saves the latest saved_at wins."""
    best = F.max(F.struct("saved_at", "html")).alias("_p")
    return result_pages.groupBy("run_id", "page_no").agg(best).select(
        "run_id", "page_no", F.col("_p.html").alias("html")
    )


def explode_result_hits(result_pages: DataFrame) -> DataFrame:
    """One raw hit per case link of each saved result page: href, link text
    and the texts of its table row's cells."""
    pages = latest_result_pages(result_pages)
    links = pages.select("run_id", "page_no", result_page_links(F.col("html")).alias("links"))
    return links.select("run_id", "page_no", F.posexplode("links").alias("row_no", "hit")).select(
        "run_id",
        "page_no",
        F.col("row_no").cast("int").alias("row_no"),
        F.col("hit.href").alias("href"),
        F.col("hit.link_text").alias("link_text"),
        F.col("hit.cells").alias("cells"),
    )


def build_listing_from_result_pages(
    result_pages: DataFrame, max_pages: int = 1, origin: str = SITE_ORIGIN
) -> DataFrame:
    """Each run's listing straight from its saved result pages.  Pages are
    limited before parsing so later pages are never read."""
    pages = result_pages.filter(F.col("page_no") <= max(1, int(max_pages)))
    return build_listing(explode_result_hits(pages), max_pages, origin)


# -- saved listings --------------------------------------------------------
def is_entry() -> F.Column:
    """A listing element that was an object (not all five strings NULL)."""
    return any_of([F.col(c).isNotNull() for c in LISTING_FIELDS])


def merge_listings(entries: DataFrame) -> DataFrame:
    """One master listing from those of several runs (``run_id``, ``ordinal``
    and the fields): a row for each case with its entry in the latest run, the
    first run that lists it and the number of runs that do.  Entries are the
    same case when ``dedupe_key`` says so."""
    filled = entries.filter(is_entry()).fillna("", list(LISTING_FIELDS)).withColumn("_key", dedupe_key())
    latest = F.max(F.struct("run_id", (-F.col("ordinal")).alias("_place"), "ordinal", *LISTING_FIELDS)).alias("_last")
    merged = filled.groupBy("_key").agg(latest, F.min("run_id").alias("first_run_id"), F.count_distinct("run_id").alias("n_runs"))
    return merged.select(*[F.col(f"_last.{c}").alias(c) for c in ("run_id", "ordinal", *LISTING_FIELDS)], "first_run_id", "n_runs")


def head_listing(listing: DataFrame, n: int = 0) -> DataFrame:
    """The first ``n`` entries by ordinal; all when ``n <= 0``."""
    return listing.filter(F.col("ordinal") <= n) if n > 0 else listing


def resolve_links(listing: DataFrame, base: str = SEARCH_PAGE) -> DataFrame:
    """ordinal and absolute url of each entry with a non-empty link."""
    return listing.select("ordinal", resolve_url(F.col("link"), base).alias("url")).filter(F.col("url").isNotNull())


def with_url_and_key(listing: DataFrame, base: str = SEARCH_PAGE) -> DataFrame:
    """Entries with ``url`` and ``source_file`` (both NULL without a link)."""
    df = listing.withColumn("url", resolve_url(F.col("link"), base))
    return df.withColumn(
        "source_file", F.when(F.col("url").isNotNull(), file_key(F.col("case_no"), F.col("url"), F.col("ordinal")))
    )


def assign_file_keys(listing: DataFrame, base: str = SEARCH_PAGE) -> DataFrame:
    """ordinal and the file name of each linked entry's page."""
    return with_url_and_key(listing, base).filter(F.col("url").isNotNull()).select("ordinal", "source_file")


# -- listing reports -------------------------------------------------------
def _stripped(listing: DataFrame, col: str) -> DataFrame:
    return listing.withColumn(col, strip(F.col(col))).filter(F.col(col) != "")


def duplicate_case_numbers(listing: DataFrame) -> DataFrame:
    """Docket numbers held by two or more entries."""
    df = _stripped(listing, "case_no").withColumn("link_s", strip(F.col("link")))
    return (
        df.groupBy("case_no")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct(F.when(F.col("link_s") != "", F.col("link_s"))).alias("n_links"),
            F.min("ordinal").alias("first_ordinal"),
        )
        .filter(F.col("n_entries") >= 2)
    )


def court_listing_counts(listing: DataFrame) -> DataFrame:
    """Entries and distinct docket numbers per court, with each court's share.

    The distinct count runs as a second aggregation over (court, case_no)
    pairs, which Spark plans with partial aggregation on both levels."""
    df = _stripped(listing, "court").withColumn("cn", strip(F.col("case_no")))
    counts = df.groupBy("court").agg(
        F.count("*").alias("n_entries"),
        F.count_distinct(F.when(F.col("cn") != "", F.col("cn"))).alias("n_cases"),
    )
    return with_total(counts, "n_entries").select(
        "court", "n_entries", "n_cases", (F.col("n_entries") / F.col("_total")).alias("share")
    )


def court_provinces(listing: DataFrame) -> DataFrame:
    """Each distinct court value, as stored, with its province."""
    courts = listing.filter(F.col("court").isNotNull() & (F.col("court") != "")).select("court").distinct()
    return courts.withColumn("province", R.province(F.col("court")))


DOCKET_TYPES = ("民初", "民终", "民再", "民特", "执")


def docket_type_mix(listing: DataFrame) -> DataFrame:
    """Distinct docket numbers per procedure type, read from the code before
    the serial number (first instance, appeal, retrial, special, enforcement)."""
    cases = _stripped(listing, "case_no").select("case_no").distinct()
    kind = F.coalesce(
        *[F.when(F.col("case_no").rlike(f"(?U){t}\\d+号$"), F.lit(t)) for t in DOCKET_TYPES], F.lit("other")
    )
    return cases.groupBy(kind.alias("docket_type")).agg(F.count("*").alias("n_cases"))


def court_level(court: F.Column) -> F.Column:
    return (
        F.when(court.contains("最高人民法院"), F.lit("supreme"))
        .when(court.contains("高级人民法院"), F.lit("high"))
        .when(court.contains("中级人民法院"), F.lit("intermediate"))
        .when(court.endswith("人民法院"), F.lit("basic"))
        .otherwise(F.lit("specialised"))
    )


def court_level_mix(listing: DataFrame) -> DataFrame:
    """Entries per court level read from the court name."""
    df = _stripped(listing, "court")
    return df.groupBy(court_level(F.col("court")).alias("level")).agg(F.count("*").alias("n_entries"))


def approx_distinct_case_numbers(listing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct docket numbers (a fixed-size sketch
    per partition, merged once) and the exact count of numbered entries."""
    df = _stripped(listing, "case_no")
    return df.agg(
        F.approx_count_distinct("case_no", rsd).cast("double").alias("approx_distinct"),
        F.count("*").alias("n_entries"),
    )


def approx_top_courts(listing: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter courts: those holding at least ``min_share`` of entries.

    Counting is a partial-aggregated group-by, whose shuffle carries one row
    per court and partition, so a court holding a tenth of all rows is
    summed map-side; the counts it reports are exact, well inside the
    allowed error."""
    df = _stripped(listing, "court")
    counts = df.groupBy("court").agg(F.count("*").alias("approx_n"))
    return with_total(counts, "approx_n").filter(F.col("approx_n") >= F.col("_total") * min_share).select(
        "court", "approx_n"
    )


# -- reference SQL (DuckDB) ----------------------------------------------------
_STRIP_SQL = "regexp_replace({c}, '^[\\s\\x1c-\\x1f\\p{{Z}}\\x85]+|[\\s\\x1c-\\x1f\\p{{Z}}\\x85]+$', '', 'g')"


def _strip_sql(col: str) -> str:
    return _STRIP_SQL.format(c=col)


DUPLICATE_CASE_NUMBERS_SQL = f"""
WITH e AS (SELECT ordinal, {_strip_sql('case_no')} AS case_no, {_strip_sql('link')} AS link FROM listing)
SELECT case_no, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(DISTINCT CASE WHEN link <> '' THEN link END) AS BIGINT) AS n_links,
       min(ordinal) AS first_ordinal
FROM e WHERE case_no <> '' GROUP BY case_no HAVING count(*) >= 2
"""

COURT_LISTING_COUNTS_SQL = f"""
WITH e AS (SELECT {_strip_sql('court')} AS court, {_strip_sql('case_no')} AS cn FROM listing),
c AS (SELECT court, count(*) AS n_entries, count(DISTINCT CASE WHEN cn <> '' THEN cn END) AS n_cases
      FROM e WHERE court <> '' GROUP BY court)
SELECT court, CAST(n_entries AS BIGINT) AS n_entries, CAST(n_cases AS BIGINT) AS n_cases,
       n_entries / (SELECT sum(n_entries) FROM c) AS share FROM c
"""

COURT_LEVEL_MIX_SQL = f"""
WITH e AS (SELECT {_strip_sql('court')} AS court FROM listing)
SELECT CASE WHEN contains(court, '最高人民法院') THEN 'supreme'
            WHEN contains(court, '高级人民法院') THEN 'high'
            WHEN contains(court, '中级人民法院') THEN 'intermediate'
            WHEN ends_with(court, '人民法院') THEN 'basic' ELSE 'specialised' END AS level,
       CAST(count(*) AS BIGINT) AS n_entries
FROM e WHERE court <> '' GROUP BY 1
"""

DOCKET_TYPE_MIX_SQL = f"""
WITH c AS (SELECT DISTINCT {_strip_sql('case_no')} AS cn FROM listing)
SELECT CASE WHEN regexp_matches(cn, '民初\\p{{Nd}}+号$') THEN '民初'
            WHEN regexp_matches(cn, '民终\\p{{Nd}}+号$') THEN '民终'
            WHEN regexp_matches(cn, '民再\\p{{Nd}}+号$') THEN '民再'
            WHEN regexp_matches(cn, '民特\\p{{Nd}}+号$') THEN '民特'
            WHEN regexp_matches(cn, '执\\p{{Nd}}+号$') THEN '执' ELSE 'other' END AS docket_type,
       CAST(count(*) AS BIGINT) AS n_cases
FROM c WHERE cn <> '' GROUP BY 1
"""

_PROVINCE_SQL = " ".join(
    f"WHEN contains(court, '{p}') THEN '{p}'" for p in R.PROVINCES
)
COURT_PROVINCES_SQL = f"""
SELECT court, CASE {_PROVINCE_SQL} END AS province
FROM (SELECT DISTINCT court FROM listing WHERE court IS NOT NULL AND court <> '')
"""

HEAD_LISTING_SQL = "SELECT ordinal, case_no, court, judgment_date, list_title, link FROM listing"

LIMIT_RESULT_PAGES_SQL = "SELECT run_id, page_no, row_no, cells, link_text, href FROM hits WHERE page_no <= 1"

APPROX_TOP_COURTS_SQL = f"""
WITH e AS (SELECT {_strip_sql('court')} AS court FROM listing), c AS (SELECT court, count(*) AS n FROM e WHERE court <> '' GROUP BY 1)
SELECT court, CAST(n AS BIGINT) AS approx_n FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""
