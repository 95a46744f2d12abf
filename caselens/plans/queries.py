"""Named queries over a folder of collection tables.

Every function takes a SparkSession and the folder that holds the tables
(``listing``, ``hits``, ``result_pages``, ``page_store``, ``saved_pages``,
``fetch_attempts``, ``corpus``, ``case_export``, ``case_archive``, ``review_labels``) and returns a DataFrame.  The
jobs in ``caselens.plans.jobs`` write the same DataFrames to their sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators import alike, clean, documents, facts, graph, history, ingest, listing, matching, outcomes, redaction, reports, similarity
from caselens.plans import jobs
from caselens.session import scratch_dir
from caselens.streaming import jobs as streams
from caselens.sources.tables import read_table

# A fixed export time keeps repeated runs of the export query comparable.
EXPORT_AT = "2026-04-01 00:00:00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# -- corpus facts --------------------------------------------------------------
def claim_amounts(spark, folder):
    return facts.claim_amounts(_t(spark, folder, "corpus"))


def judgment_amounts(spark, folder):
    return facts.judgment_amounts(_t(spark, folder, "corpus"))


def support_rates(spark, folder):
    return facts.support_rates(_t(spark, folder, "corpus"))


def outcome_labels(spark, folder):
    return facts.outcome_labels(_t(spark, folder, "corpus"))


def trial_days(spark, folder):
    return facts.trial_days(_t(spark, folder, "corpus"))


def defendant_absence(spark, folder):
    return facts.defendant_absence(_t(spark, folder, "corpus"))


def esign_validity(spark, folder):
    return facts.esign_validity(_t(spark, folder, "corpus"))


def plaintiff_counsel(spark, folder):
    return facts.plaintiff_counsel(_t(spark, folder, "corpus"))


def public_notice(spark, folder):
    return facts.public_notice(_t(spark, folder, "corpus"))


def claim_snippets(spark, folder):
    return facts.claim_snippets(_t(spark, folder, "corpus"))


def parse_corpus_cases(spark, folder):
    return facts.parse_corpus_cases(_t(spark, folder, "corpus"))


def search_corpus(spark, folder):
    return facts.search_corpus(_t(spark, folder, "corpus"))


def _corpus_facts(spark, folder) -> DataFrame:
    corpus = facts.corpus_text(_t(spark, folder, "corpus"))
    return facts.with_case_facts(corpus, "main_text")


def absence_outcome_matrix(spark, folder):
    return reports.pair_counts(_corpus_facts(spark, folder), "defendant_absent", "outcome")


def counsel_outcome_matrix(spark, folder):
    return reports.pair_counts(_corpus_facts(spark, folder), "plaintiff_counsel", "outcome")


def esign_validity_by_year(spark, folder):
    return reports.esign_validity_by_year(_corpus_facts(spark, folder))


def monthly_judgment_counts(spark, folder):
    return reports.monthly_judgment_counts(_t(spark, folder, "corpus"))


def public_notice_rate_by_province(spark, folder):
    return reports.public_notice_rate_by_province(parse_corpus_cases(spark, folder))


def trial_days_by_province(spark, folder):
    return reports.trial_days_by_province(parse_corpus_cases(spark, folder))


def support_rate_outliers(spark, folder):
    return reports.support_rate_outliers(parse_corpus_cases(spark, folder))


def approx_support_rate_quantiles(spark, folder):
    return reports.approx_quantiles(support_rates(spark, folder), "support_rate")


def redact_party_names(spark, folder):
    return redaction.redact_party_names(_t(spark, folder, "corpus"))


def appeal_outcome_changes(spark, folder):
    return outcomes.appeal_outcome_changes(_t(spark, folder, "corpus"))


def outcome_drivers(spark, folder):
    return outcomes.outcome_drivers(parse_corpus_cases(spark, folder))


# -- case table reports --------------------------------------------------------
def _measures(spark, folder) -> DataFrame:
    return clean.case_measures(_t(spark, folder, "case_export"))


def case_measures(spark, folder):
    return _measures(spark, folder)


def top_causes(spark, folder):
    return reports.top_causes(_measures(spark, folder))


def province_counts(spark, folder):
    return reports.province_counts(_measures(spark, folder))


def claim_bands(spark, folder):
    return reports.claim_bands(_measures(spark, folder))


def claim_bands_by_cause(spark, folder):
    return reports.claim_bands_by_cause(_measures(spark, folder))


def outcome_share(spark, folder):
    return reports.outcome_share(_measures(spark, folder))


def win_rate_by_cause(spark, folder):
    return reports.win_rate_by_cause(_measures(spark, folder))


def win_rate_by_province(spark, folder):
    return reports.win_rate_by_province(_measures(spark, folder))


def win_rate_by_cause_province(spark, folder):
    return reports.win_rate_by_cause_province(_measures(spark, folder))


def support_rate_summary(spark, folder):
    return reports.support_rate_summary(_measures(spark, folder))


def support_rate_histogram(spark, folder):
    return reports.support_rate_histogram(_measures(spark, folder))


def export_cases(spark, folder):
    return clean.export_cases(_t(spark, folder, "case_export"), EXPORT_AT)


def analyze_cases(spark, folder):
    return jobs.analysis_overview(_t(spark, folder, "case_export"))


def upsert_case_table(spark, folder):
    return jobs.upsert_case_table(_t(spark, folder, "case_export"), _t(spark, folder, "page_store"), EXPORT_AT)


# -- stored pages --------------------------------------------------------------
def extract_main_text(spark, folder):
    return documents.extract_main_text(_t(spark, folder, "page_store"))


def extract_page_metadata(spark, folder):
    return documents.extract_page_metadata(_t(spark, folder, "page_store"))


def parse_cases(spark, folder):
    return jobs.parse_cases(_t(spark, folder, "page_store"))


def share_case_table(spark, folder):
    return jobs.share_case_table(_t(spark, folder, "page_store"))


def quarantine_parse_errors(spark, folder):
    """Every stored file with its parse status: failed pages keep a row with
    blank facts and the error message."""
    cases = jobs.parse_cases(_t(spark, folder, "page_store"))
    return cases.select(
        "source_file", F.col("parse_error").isNotNull().alias("failed"), "parse_error", "case_no", "outcome"
    )


def complete_case_table(spark, folder):
    return matching.complete_case_table(_t(spark, folder, "page_store"), _t(spark, folder, "listing"))


def adopt_saved_pages(spark, folder):
    return matching.match_saved_pages(_t(spark, folder, "saved_pages"), _t(spark, folder, "listing"), _t(spark, folder, "page_store"))


def refresh_case_study(spark, folder):
    """One refresh of a copy of the page store and of all exported cases; the
    reports on the merged case table."""
    out = scratch_dir(spark, "refresh")
    _t(spark, folder, "page_store").write.parquet(f"{out}/page_store")
    cases = _t(spark, folder, "case_export").unionByName(_t(spark, folder, "case_archive"))
    merged = jobs.run_refresh(spark, _t(spark, folder, "listing"), _t(spark, folder, "fetch_attempts"), _t(spark, folder, "saved_pages"), cases,
                              f"{out}/page_store", f"{out}/failures", f"{out}/cases", f"{out}/reports", EXPORT_AT)
    return jobs.analysis_overview(merged)


def case_number_collisions(spark, folder):
    return documents.case_number_collisions(_t(spark, folder, "page_store"))


def compact_page_store(spark, folder):
    return jobs.compact_page_store(_t(spark, folder, "page_store"))


def stale_stub_files(spark, folder):
    return ingest.stale_stub_files(_t(spark, folder, "page_store"))


def rule_accuracy_vs_review(spark, folder):
    return jobs.rule_accuracy_vs_review(_t(spark, folder, "page_store"), _t(spark, folder, "review_labels"))


def corrected_outcome_shares(spark, folder):
    return jobs.corrected_outcome_shares(_t(spark, folder, "page_store"), _t(spark, folder, "review_labels"))


def win_rate_intervals(spark, folder):
    return jobs.win_rate_intervals(_t(spark, folder, "case_export"))


def similar_cases(spark, folder):
    return alike.similar_cases(_t(spark, folder, "corpus"))


def case_table_history(spark, folder):
    return history.case_history(_t(spark, folder, "case_export"), _t(spark, folder, "case_archive"))


def claim_extraction_error(spark, folder):
    return jobs.claim_extraction_error(_t(spark, folder, "page_store"), _t(spark, folder, "review_labels"))


def reviewer_agreement(spark, folder):
    return jobs.reviewer_agreement(_t(spark, folder, "page_store"), _t(spark, folder, "review_labels"))


# -- listings ------------------------------------------------------------------
def listing_fields(spark, folder):
    return listing.listing_fields(_t(spark, folder, "hits"))


def limit_result_pages(spark, folder):
    return listing.limit_result_pages(_t(spark, folder, "hits")).select(
        "run_id", "page_no", "row_no", "cells", "link_text", "href"
    )


def dedupe_listing(spark, folder):
    return listing.dedupe_listing(_t(spark, folder, "hits"))


def build_listing_from_hits(spark, folder):
    return listing.build_listing(_t(spark, folder, "hits"))


def explode_result_hits(spark, folder):
    return listing.explode_result_hits(_t(spark, folder, "result_pages"))


def build_listing_from_result_pages(spark, folder):
    return listing.build_listing_from_result_pages(_t(spark, folder, "result_pages"))


def head_listing(spark, folder):
    return listing.head_listing(_t(spark, folder, "listing"))


def resolve_links(spark, folder):
    return listing.resolve_links(_t(spark, folder, "listing"))


def assign_file_keys(spark, folder):
    return listing.assign_file_keys(_t(spark, folder, "listing"))


def duplicate_case_numbers(spark, folder):
    return listing.duplicate_case_numbers(_t(spark, folder, "listing"))


def court_listing_counts(spark, folder):
    return listing.court_listing_counts(_t(spark, folder, "listing"))


def court_provinces(spark, folder):
    return listing.court_provinces(_t(spark, folder, "listing"))


def docket_type_mix(spark, folder):
    return listing.docket_type_mix(_t(spark, folder, "listing"))


def court_level_mix(spark, folder):
    return listing.court_level_mix(_t(spark, folder, "listing"))


def approx_distinct_case_numbers(spark, folder):
    return listing.approx_distinct_case_numbers(_t(spark, folder, "listing"))


def approx_top_courts(spark, folder):
    return listing.approx_top_courts(_t(spark, folder, "listing"))


def listing_page_mismatch(spark, folder):
    return jobs.listing_page_mismatch(_t(spark, folder, "listing"), _t(spark, folder, "page_store"))


# -- fetching ------------------------------------------------------------------
def plan_page_fetches(spark, folder):
    return ingest.plan_page_fetches(_t(spark, folder, "listing"), _t(spark, folder, "page_store"))


def _batch(spark, folder) -> DataFrame:
    return ingest.ingest_batch(
        _t(spark, folder, "listing"), _t(spark, folder, "fetch_attempts"), _t(spark, folder, "page_store")
    )


def ingest_status(spark, folder):
    return _batch(spark, folder).select("ordinal", "status", "source_file", "url")


def ingest_fetch_batch(spark, folder):
    return ingest_status(spark, folder)


def ingest_totals(spark, folder):
    return ingest.ingest_totals(_batch(spark, folder))


def failure_log(spark, folder):
    return ingest.failure_log(_batch(spark, folder))


def fetch_backlog_by_court(spark, folder):
    return ingest.fetch_backlog_by_court(_t(spark, folder, "listing"), _t(spark, folder, "page_store"))


def store_coverage_by_court(spark, folder):
    return ingest.store_coverage_by_court(_t(spark, folder, "listing"), _t(spark, folder, "page_store"))


def flag_fetched_pages(spark, folder):
    return ingest.flag_fetched_pages(_t(spark, folder, "fetch_attempts"))


def fetch_retry_stats(spark, folder):
    return ingest.fetch_retry_stats(_t(spark, folder, "fetch_attempts"))


def challenge_rate_by_day(spark, folder):
    return ingest.challenge_rate_by_day(_t(spark, folder, "fetch_attempts"))


def fetch_latency_by_entry(spark, folder):
    return ingest.fetch_latency_by_entry(_t(spark, folder, "fetch_attempts"))


# -- incremental (streaming) -----------------------------------------------------
def stream_outcome_counts(spark, folder):
    return streams.stream_outcome_counts(spark, folder, scratch_dir(spark, "stream-outcome-counts"))


def stream_fetch_status(spark, folder):
    return streams.stream_fetch_status(spark, folder, scratch_dir(spark, "stream-fetch-status"))


def stream_listing_dedupe(spark, folder):
    return streams.stream_listing_dedupe(spark, folder, scratch_dir(spark, "stream-listing-dedupe"))


def parse_cases_incremental(spark, folder):
    return streams.parse_cases_incremental(spark, folder, scratch_dir(spark, "parse-cases-incremental"))


# -- similarity and families -----------------------------------------------------
def near_duplicate_judgments(spark, folder):
    return similarity.near_duplicate_pairs(_t(spark, folder, "corpus"))


def near_duplicate_clusters(spark, folder):
    return similarity.near_duplicate_clusters(_t(spark, folder, "corpus"))


def appeal_lineage_groups(spark, folder):
    return graph.docket_families(_t(spark, folder, "corpus"))


# -- learned checks ----------------------------------------------------------
def outcome_classifier(spark, folder):
    return jobs.outcome_classifier(_t(spark, folder, "page_store"), _t(spark, folder, "review_labels"))


def claim_amount_model(spark, folder):
    return jobs.claim_amount_model(_t(spark, folder, "page_store"), _t(spark, folder, "review_labels"))


def cause_classifier(spark, folder):
    return jobs.cause_classifier(_t(spark, folder, "page_store"))


# -- export quality ------------------------------------------------------------
def export_batch_summary(spark, folder):
    return reports.export_batch_summary(_t(spark, folder, "case_export"))


def win_rate_by_court_level(spark, folder):
    return reports.win_rate_by_court_level(_t(spark, folder, "case_export"))
