"""Whole jobs: parse stored pages into cases, export and analyse a case
table, ingest a fetch batch, compact the page store and build listings.

Each job is a composition of the operators plus its sinks.  The functions
that build DataFrames are separate from the ones that write them, so the
same plan can be inspected, tested and written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions.text import blank_to_null, wall_micros
from caselens.operators import clean, ingest, listing, matching, redaction, reports, uncertainty
from caselens.operators.documents import of_readable_copy, parse_documents, parsed_store, readable_pages
from caselens.operators.facts import parse_corpus_cases, with_case_facts
from caselens.session import stored
from caselens.sources import files
from caselens.sources.workbooks import write_workbooks

CASE_COLUMNS = (
    "case_no", "cause", "claim_amount", "judgment_amount", "support_rate", "outcome", "court", "province",
    "trial_days", "defendant_absent", "esign_validity", "plaintiff_counsel", "public_notice",
    "source_file", "title", "claim_snippet", "parse_error",
)
CASE_SCHEMA = (
    "case_no string, cause string, claim_amount double, judgment_amount double, support_rate double, "
    "outcome string, court string, province string, trial_days int, defendant_absent string, "
    "esign_validity string, plaintiff_counsel string, public_notice string, source_file string, "
    "title string, claim_snippet string, parse_error string"
)


# -- J1: pages to cases --------------------------------------------------------
def cases_from_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """Typed case rows from parsed documents, after the columns ``keep``.  Metadata gives docket number,
    cause, court and title; every other fact comes from the main text.  A
    page that failed to parse keeps its row with every fact NULL."""
    facts = with_case_facts(docs.withColumn("main_text", F.coalesce("text", F.lit(""))), "main_text", court="court")
    ok = F.col("parse_error").isNull()
    out = []
    for c in CASE_COLUMNS:
        if c in ("source_file", "parse_error"):
            out.append(F.col(c))
            continue
        value = F.col(c)
        if c in ("case_no", "cause", "court", "title"):
            value = blank_to_null(value)
        out.append(F.when(ok, value).alias(c))
    return facts.select(*keep, *out)


def parse_cases(page_store: DataFrame) -> DataFrame:
    """One case row per stored file, read from its largest stored copy."""
    return of_readable_copy(cases_from_documents(parsed_store(page_store), "copy_rank"))


def write_cases(cases: DataFrame, csv_path: str, json_path: str) -> DataFrame:
    """Write the case table as UTF-8 CSV (ordered by file) and JSON lines,
    with the published Chinese column names and plain amounts.  Pages are
    parsed once, into an intermediate table that both files are written from
    and that is returned.  Fails when there is nothing to write."""
    cases = stored(cases, "cases")
    if cases.isEmpty():
        raise ValueError("no pages to parse")
    published = files.with_published_names(case_strings(cases, *clean.CASE_FIELDS, "source_file", "title", "claim_snippet", "parse_error"))
    files.write_csv(published, csv_path, order_by="source_file")
    files.write_json(published, json_path)
    return cases


def run_parse_cases(spark: SparkSession, store_path: str, csv_path: str, json_path: str) -> DataFrame:
    return write_cases(parse_cases(spark.read.parquet(store_path)), csv_path, json_path)


def share_case_table(page_store: DataFrame) -> DataFrame:
    """The case table with neutral labels for the parties in titles and
    snippets, and ``n_parties``, the names found on the page.  A page that
    failed to parse has only its file name and 0."""
    docs = redaction.with_shared_columns(parsed_store(page_store, whole=True))
    shared = ("shared_title", "shared_snippet", "n_parties")
    cases = of_readable_copy(cases_from_documents(docs, "copy_rank", *shared).select("copy_rank", *CASE_COLUMNS, *shared))
    ok = F.col("parse_error").isNull()
    return cases.select(
        *[c for c in CASE_COLUMNS if c not in ("title", "claim_snippet", "parse_error")],
        F.when(ok, F.col("shared_title")).alias("title"), F.when(ok, F.col("shared_snippet")).alias("claim_snippet"), F.when(ok, F.col("n_parties")).otherwise(0).alias("n_parties"))


def run_share_case_table(spark: SparkSession, store_path: str, csv_path: str) -> DataFrame:
    """Write the shareable case table as CSV, under its published names."""
    cases = stored(share_case_table(spark.read.parquet(store_path)), "shared-cases")
    files.write_csv(files.with_published_names(case_strings(cases, *cases.columns)), csv_path, order_by="source_file")
    return cases


def run_parse_corpus(corpus: DataFrame, path: str) -> None:
    """Write the case table of a plain-text corpus as Parquet."""
    parse_corpus_cases(corpus).write.parquet(path)


# -- J2: export ----------------------------------------------------------------
def export_time(at: str | None = None) -> str:
    """One export time per run, ``yyyy-MM-dd HH:mm:ss``."""
    return at or _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def run_export_cases(spark: SparkSession, case_export: DataFrame, csv_path: str, workbook_path: str, at: str | None = None) -> DataFrame:
    """Write the publishable case table as CSV files and, with the same
    values, as spreadsheet files."""
    out = clean.export_cases(case_export, export_time(at))
    published = files.with_published_names(out)
    files.write_csv(published, csv_path)
    write_workbooks(published, workbook_path)
    return out


# -- J3: analysis ------------------------------------------------------------
REPORT_FILES = {
    "top_causes": "案由_top10",
    "province_counts": "省份_count",
    "claim_bands": "诉请标的额分段",
    "outcome_share": "结果占比",
    "win_rate_by_cause": "胜诉率_按案由",
    "win_rate_by_province": "胜诉率_按省份",
    "support_rate_summary": "标的支持率汇总",
    "support_rate_histogram": "标的支持率分布",
}
# Columns of the report files and their headers; rows keep their order.
REPORT_HEADERS = {
    "top_causes": {"cause": "_案由", "n": "件数"},
    "province_counts": {"province": "_省份", "n": "件数"},
    "claim_bands": {"bucket": "_诉请", "n": "件数"},
    "outcome_share": {"outcome": "是否胜诉", "n": "件数", "pct": "占比"},
    "win_rate_by_cause": {"cause": "_案由", "n": "条数", "win_rate": "胜诉率均值"},
    "win_rate_by_province": {"province": "_省份", "n": "条数", "win_rate": "胜诉率均值"},
    "support_rate_summary": {"metric": "指标", "value": "值"},
    "support_rate_histogram": {"bin_no": "区间", "lo": "下限", "hi": "上限", "n": "件数"},
}


def analyze_cases(case_export: DataFrame, measures: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight result tables of the report job over one measures table
    (``measures`` lets a caller pass a persisted one)."""
    m = measures if measures is not None else clean.case_measures(case_export)
    return {
        "top_causes": reports.top_causes(m),
        "province_counts": reports.province_counts(m),
        "claim_bands": reports.claim_bands(m),
        "outcome_share": reports.outcome_share(m),
        "win_rate_by_cause": reports.win_rate_by_cause(m),
        "win_rate_by_province": reports.win_rate_by_province(m),
        "support_rate_summary": reports.support_rate_summary(m),
        "support_rate_histogram": reports.support_rate_histogram(m),
    }


def run_analysis(case_export: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the eight result tables.  The narrow measures table is
    persisted while the eight aggregations read it, then released."""
    measures = clean.case_measures(case_export).persist()
    try:
        results = analyze_cases(case_export, measures)
        for name, df in results.items():
            df = df.select(*[F.col(c).alias(header) for c, header in REPORT_HEADERS[name].items()])
            files.write_csv(df, f"{out_dir.rstrip('/')}/{REPORT_FILES[name]}", single_file=True)
    finally:
        measures.unpersist()
    return analyze_cases(case_export)


def analysis_overview(case_export: DataFrame) -> DataFrame:
    """All eight result tables as one long table (report, key, measure,
    value), one branch for each table."""
    parts = []
    for name, df in analyze_cases(case_export).items():
        key_cols = [c for c in df.columns if c not in ("n", "pct", "win_rate", "value", "lo", "hi")]
        val_cols = [c for c in df.columns if c not in key_cols]
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
        values = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in val_cols])
        parts.append(df.select(F.lit(name).alias("report"), key.alias("key"), F.inline(values)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- upsert ------------------------------------------------------------------
def upsert_cases(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge newly parsed cases into a case table by file name: a file's new
    row replaces its old one, other rows stay.  A left anti join removes the
    replaced rows, so nothing is shuffled beyond the two sides' keys."""
    cols = existing.columns
    kept = existing.join(updates.select("source_file").distinct(), "source_file", "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def case_table_from_export(case_export: DataFrame) -> DataFrame:
    """A case table in export form with one row per file (a file exported
    several times keeps its latest export)."""
    others = [c for c in clean.EXPORT_COLUMNS if c not in ("exported_at", "source_file")]
    best = F.max(F.struct("exported_at", *others)).alias("_r")
    return case_export.groupBy("source_file").agg(best).select(
        *[F.col(f"_r.{c}").alias(c) if c != "source_file" else F.col(c) for c in clean.EXPORT_COLUMNS]
    )


def case_strings(cases: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of typed case rows as published strings: blank for missing,
    amounts without a trailing .0, the rate with two decimals."""
    def amount(c):
        d = F.col(c).cast("decimal(38,10)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(d, r"0+$", ""), r"\.$", "")
        return F.coalesce(trimmed, F.lit(""))

    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    cols = {
        "claim_amount": amount("claim_amount"),
        "judgment_amount": amount("judgment_amount"),
        "support_rate": F.coalesce(F.regexp_replace(F.format_number("support_rate", 2), ",", ""), F.lit("")),
    }
    return cases.select(*[cols[c].alias(c) if c in cols else text(c).alias(c) for c in columns])


def upsert_case_table(case_export: DataFrame, page_store: DataFrame, at: str) -> DataFrame:
    """Re-parse the stored pages and merge them into the exported table.  A
    page that can't be parsed leaves the row that its file already has."""
    existing = case_table_from_export(case_export)
    known = existing.select("source_file", F.lit(True).alias("known")).distinct()
    parsed = parse_cases(page_store).join(known, "source_file", "left")
    fresh = case_strings(parsed.filter(F.col("parse_error").isNull() | F.col("known").isNull()), *clean.CASE_FIELDS, "source_file", "title")
    return upsert_cases(existing, clean.stamp_export(fresh, at))


# -- fetch batches -------------------------------------------------------------
def run_ingest_batch(
    spark: SparkSession,
    listing_df: DataFrame,
    attempts: DataFrame,
    store_path: str,
    failure_log: str,
    base: str = listing.SEARCH_PAGE,
) -> tuple[DataFrame, dict]:
    """Take a batch of fetch attempts: append accepted pages to the store,
    append failed entries to the failure log and report the totals.

    The batch is computed against the store as it was before the run and
    written out once before anything is appended, so the appends cannot feed
    back into the statuses."""
    store = spark.read.parquet(store_path)
    batch = ingest.ingest_batch(listing_df, attempts, store, base)
    frozen = stored(batch, "ingest-batch")
    files.append_pages(ingest.new_store_rows(frozen, attempts), store_path)
    files.append_failures(ingest.failure_log(frozen), failure_log)
    totals = ingest.ingest_totals(frozen).first().asDict()
    return frozen.select("ordinal", "status", "source_file", "url"), totals


def run_adopt_saved_pages(spark: SparkSession, saved_pages: DataFrame, listing_df: DataFrame, store_path: str, base: str = listing.SEARCH_PAGE) -> DataFrame:
    """Append the pages saved by hand that the store lacks; stored rows stay as
    they are.  Returns what became of each page."""
    matches = stored(matching.match_saved_pages(saved_pages, listing_df, spark.read.parquet(store_path)), "matches")
    files.append_pages(matching.adopted_pages(matches, saved_pages, listing_df, base), store_path)
    return matches


def run_refresh(
    spark: SparkSession, listing_df: DataFrame, attempts: DataFrame, saved_pages: DataFrame, case_table: DataFrame,
    store_path: str, failure_log: str, table_path: str, report_path: str, at: str | None = None,
) -> DataFrame:
    """Bring everything up to date after a crawl, each part working on what the
    one before left: fetched pages, then pages saved by hand go to the store,
    the store's cases are merged into ``case_table``, and the reports are
    written for the merged table, which is returned.

    The merged table is published as a new version under ``table_path``, so it
    can be the next run's ``case_table``.  A run that was broken off can be
    repeated: pages that the store holds are not added again."""
    run_ingest_batch(spark, listing_df, attempts, store_path, failure_log)
    run_adopt_saved_pages(spark, saved_pages, listing_df, store_path)
    merged = upsert_case_table(case_table, spark.read.parquet(store_path), export_time(at))
    merged = spark.read.parquet(files.publish_version(spark, merged, table_path))
    run_analysis(merged, report_path)
    return merged


# -- page store ----------------------------------------------------------------
def compact_page_store(page_store: DataFrame) -> DataFrame:
    """One row per file: its largest copy, then the latest, then the
    smallest html; superseded stubs disappear."""
    return readable_pages(page_store, tie_on_html=True)


def run_compact_page_store(spark: SparkSession, store: DataFrame, root: str) -> str:
    """Publish the compacted store as a new version under ``root``."""
    return files.publish_version(spark, compact_page_store(store), root)


# -- listings ------------------------------------------------------------------
PREVIEW_ENTRIES = 50


def write_listings(listings: DataFrame, out_dir: str, preview: int = PREVIEW_ENTRIES) -> None:
    """Each run's listing as JSON lines (one folder per run) plus a preview
    of its first entries."""
    out = out_dir.rstrip("/")
    files.write_json(listings, f"{out}/listing", partition_by="run_id")
    files.write_json(listing.head_listing(listings, preview), f"{out}/preview", partition_by="run_id")


def outcome_rule_labels(page_store: DataFrame, reviewed: DataFrame) -> DataFrame:
    """source_file, outcome and claim as the case parser gives them, for the
    files of ``reviewed``; no other page is parsed."""
    pages = page_store.join(reviewed.select("source_file").distinct(), "source_file", "left_semi")
    return parse_cases(pages).select("source_file", "outcome", "claim_amount")


def reviewed_value(review_labels: DataFrame, col: str) -> DataFrame:
    """Per file, the value of ``col`` from its latest non-NULL reviews; files
    whose latest reviews disagree are left out."""
    r = review_labels.filter(F.col(col).isNotNull())
    latest = r.groupBy("source_file").agg(F.max("reviewed_at").alias("_t"))
    at_latest = r.join(latest, "source_file").filter(F.col("reviewed_at") == F.col("_t"))
    agreed = at_latest.groupBy("source_file").agg(
        F.min(col).alias("_lo"), F.max(col).alias("_hi")
    ).filter(F.col("_lo") == F.col("_hi"))
    return agreed.select("source_file", F.col("_lo").alias(col))


def rule_accuracy_vs_review(page_store: DataFrame, review_labels: DataFrame) -> DataFrame:
    """Confusion matrix of the outcome rules against reviewed outcomes."""
    checked = reviewed_value(review_labels, "checked_outcome")
    rules = outcome_rule_labels(page_store, checked)
    both = rules.join(checked, "source_file")
    return both.groupBy(F.col("outcome").alias("rule_outcome"), "checked_outcome").agg(F.count("*").alias("n"))


def corrected_outcome_shares(page_store: DataFrame, review_labels: DataFrame) -> DataFrame:
    """True shares of the outcomes over all stored pages that can be parsed,
    estimated from the rules' labels and the reviews."""
    ruled = parse_cases(page_store).filter("parse_error is null").select("source_file", "outcome")
    return uncertainty.corrected_shares(ruled, reviewed_value(review_labels, "checked_outcome"))


def win_rate_intervals(case_export: DataFrame) -> DataFrame:
    """Win rates per cause and province with intervals over courts."""
    return uncertainty.win_rate_intervals(clean.case_measures(case_export, "court"))


def claim_extraction_error(page_store: DataFrame, review_labels: DataFrame) -> DataFrame:
    """How often the extracted claim equals, misses or differs from the
    reviewed amount."""
    checked = reviewed_value(review_labels, "checked_claim_amount")
    both = outcome_rule_labels(page_store, checked).join(checked, "source_file")
    got, want = F.col("claim_amount"), F.col("checked_claim_amount")
    return both.agg(
        F.count("*").alias("n_checked"),
        F.count_if(got == want).alias("n_exact"),
        F.count_if(got.isNull()).alias("n_missing"),
        F.count_if(got.isNotNull() & (got != want)).alias("n_wrong"),
    ).withColumn("exact_share", F.when(F.col("n_checked") > 0, F.col("n_exact") / F.col("n_checked")))


def reviewer_agreement(page_store: DataFrame, review_labels: DataFrame) -> DataFrame:
    """Per reviewer: outcome reviews of stored pages and agreement with the
    rules."""
    reviews = review_labels.filter(F.col("checked_outcome").isNotNull()).dropDuplicates()
    both = reviews.join(outcome_rule_labels(page_store, reviews), "source_file")
    return (
        both.groupBy("reviewer")
        .agg(F.count("*").alias("n_reviews"), F.count_if(F.col("checked_outcome") == F.col("outcome")).alias("n_agree"))
        .withColumn("agree_rate", F.col("n_agree") / F.col("n_reviews"))
    )


def listing_page_mismatch(listing_df: DataFrame, page_store: DataFrame, base: str = listing.SEARCH_PAGE) -> DataFrame:
    """Listing metadata against the metadata read from the stored page with
    the same URL."""
    from caselens.functions.text import strip

    entries = listing_df.select(
        "ordinal",
        listing.resolve_url(F.col("link"), base).alias("url"),
        blank_to_null(strip(F.col("case_no"))).alias("listing_case_no"),
        blank_to_null(strip(F.col("court"))).alias("listing_court"),
    ).filter(F.col("url").isNotNull())
    pages = page_store.join(entries.select("url").distinct(), "url", "left_semi").groupBy("url").agg(
        F.min(F.struct(
            (-F.col("size_bytes")).alias("s"),
            (-wall_micros("stored_at")).alias("t"),
            "html",
        )).alias("_p")
    ).select("url", F.col("_p.html").alias("html"))
    meta = parse_documents(pages, keep=("url",)).select(
        "url", blank_to_null(F.col("case_no")).alias("page_case_no"), blank_to_null(F.col("court")).alias("page_court")
    )
    both = entries.join(meta, "url")
    return both.select(
        "ordinal", "url", "listing_case_no", "page_case_no", "listing_court", "page_court",
        (F.col("listing_case_no") == F.col("page_case_no")).alias("case_no_match"),
        (F.col("listing_court") == F.col("page_court")).alias("court_match"),
    )



# -- learned checks ----------------------------------------------------------
def outcome_classifier(page_store: DataFrame, review_labels: DataFrame) -> DataFrame:
    """Predict every stored page's outcome with a model trained on reviewed
    labels; files whose name hashes to a first hex digit 0-2 are held out."""
    from caselens.operators import models

    docs = of_readable_copy(parsed_store(page_store).select("source_file", "copy_rank", "text"))
    feats = stored(models.outcome_features(docs), "features")
    reviewed = reviewed_value(review_labels, "checked_outcome").withColumnRenamed("checked_outcome", "label_text")
    train = feats.join(reviewed, "source_file").filter(~models.held_out("source_file", "012"))
    if train.select("label_text").distinct().limit(2).count() < 2:
        # Too few reviews to learn from: fall back to the rules.
        return feats.select("source_file", F.col("rule_outcome").alias("predicted_outcome"),
                            F.lit(1.0).alias("confidence"))
    model = models.train_outcome_model(train)
    return models.predict_outcomes(model, feats)


def cause_classifier(page_store: DataFrame) -> DataFrame:
    """Fill in missing or furniture causes with a model learned from pages
    that state their cause; held-out labelled files are predicted too, to
    measure accuracy."""
    from caselens.operators import models

    docs = stored(of_readable_copy(parsed_store(page_store).select("source_file", "copy_rank", "text", "title", "cause")), "documents")
    labelled = (F.col("cause") != "") & (F.col("cause") != models.FURNITURE_CAUSE)
    ho = models.held_out("source_file", "01")
    feats = models.cause_features(docs)
    train = feats.filter(labelled & ~ho)
    targets = feats.filter(~labelled | ho).withColumn("held_out", labelled & ho)
    if train.select("cause").distinct().limit(2).count() < 2:
        fallback = train.select(F.first("cause", ignorenulls=True).alias("c")).first()
        guess = fallback.c if fallback is not None else None
        return targets.select("source_file", F.lit(guess).cast("string").alias("predicted_cause"), "held_out")
    by_title = models.match_titles(targets, models.cause_vocabulary(train))
    model = models.train_cause_model(train)
    by_text = models.predict_causes(model, targets).select("source_file", "predicted_cause", "held_out")
    return by_text.join(by_title, "source_file", "left").select(
        "source_file", F.coalesce("title_cause", "predicted_cause").alias("predicted_cause"), "held_out"
    )


def claim_amount_model(page_store: DataFrame, review_labels: DataFrame) -> DataFrame:
    """Which amount of each stored page is the claim, by a model trained on the
    reviewed amounts; files whose name hashes to a first hex digit 0-2 are held
    out."""
    from caselens.operators import amounts, models

    pages = parsed_store(page_store).select("source_file", "copy_rank", amounts.stated_amounts(F.col("text")).alias("amounts"))
    pages = stored(of_readable_copy(pages).withColumn("held_out", models.held_out("source_file", "012")), "amounts")
    reviewed = reviewed_value(review_labels, "checked_claim_amount").withColumnRenamed("checked_claim_amount", "checked")
    model = amounts.train(pages.filter(~F.col("held_out")).join(reviewed, "source_file"))
    chosen = amounts.choose(model, pages)
    return pages.select("source_file", "held_out").join(chosen, "source_file", "left")
