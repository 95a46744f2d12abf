"""Reference SQL, in DuckDB's dialect, for the queries whose result plain
SQL can state.  Tests run each statement over the same Parquet tables
(registered as views under their table names) and compare it with the
Spark query.  The statements live beside the operators they check; this
module only gathers them by query name."""

from caselens.operators import facts, history, ingest, listing, reports

ORACLE_SQL: dict[str, str] = {
    "case_table_history": history.CASE_TABLE_HISTORY_SQL,
    "top_causes": reports.TOP_CAUSES_SQL,
    "province_counts": reports.PROVINCE_COUNTS_SQL,
    "claim_bands": reports.CLAIM_BANDS_SQL,
    "claim_bands_by_cause": reports.CLAIM_BANDS_BY_CAUSE_SQL,
    "outcome_share": reports.OUTCOME_SHARE_SQL,
    "win_rate_by_cause": reports.WIN_RATE_BY_CAUSE_SQL,
    "win_rate_by_province": reports.WIN_RATE_BY_PROVINCE_SQL,
    "win_rate_by_cause_province": reports.WIN_RATE_BY_CAUSE_PROVINCE_SQL,
    "support_rate_summary": reports.SUPPORT_RATE_SUMMARY_SQL,
    "support_rate_histogram": reports.SUPPORT_RATE_HISTOGRAM_SQL,
    "duplicate_case_numbers": listing.DUPLICATE_CASE_NUMBERS_SQL,
    "court_listing_counts": listing.COURT_LISTING_COUNTS_SQL,
    "court_level_mix": listing.COURT_LEVEL_MIX_SQL,
    "docket_type_mix": listing.DOCKET_TYPE_MIX_SQL,
    "court_provinces": listing.COURT_PROVINCES_SQL,
    "head_listing": listing.HEAD_LISTING_SQL,
    "limit_result_pages": listing.LIMIT_RESULT_PAGES_SQL,
    "fetch_retry_stats": ingest.FETCH_RETRY_STATS_SQL,
    "challenge_rate_by_day": ingest.CHALLENGE_RATE_BY_DAY_SQL,
    "fetch_latency_by_entry": ingest.FETCH_LATENCY_BY_ENTRY_SQL,
    "stale_stub_files": ingest.STALE_STUB_FILES_SQL,
    "outcome_labels": facts.OUTCOME_LABELS_SQL,
    "public_notice": facts.PUBLIC_NOTICE_SQL,
    "esign_validity": facts.ESIGN_VALIDITY_SQL,
    "claim_snippets": facts.CLAIM_SNIPPETS_SQL,
    "monthly_judgment_counts": facts.MONTHLY_JUDGMENT_COUNTS_SQL,
    "search_corpus": facts.SEARCH_CORPUS_SQL,
    "defendant_absence": facts.DEFENDANT_ABSENCE_SQL,
    "claim_amounts": facts.CLAIM_AMOUNTS_SQL,
    "judgment_amounts": facts.JUDGMENT_AMOUNTS_SQL,
    "support_rates": facts.SUPPORT_RATES_SQL,
    "trial_days": facts.TRIAL_DAYS_SQL,
    "plaintiff_counsel": facts.PLAINTIFF_COUNSEL_SQL,
    "absence_outcome_matrix": facts.ABSENCE_OUTCOME_MATRIX_SQL,
    "counsel_outcome_matrix": facts.COUNSEL_OUTCOME_MATRIX_SQL,
    "public_notice_rate_by_province": facts.PUBLIC_NOTICE_RATE_BY_PROVINCE_SQL,
    "trial_days_by_province": facts.TRIAL_DAYS_BY_PROVINCE_SQL,
    "esign_validity_by_year": facts.ESIGN_VALIDITY_BY_YEAR_SQL,
    "approx_top_courts": listing.APPROX_TOP_COURTS_SQL,
    "support_rate_outliers": facts.SUPPORT_RATE_OUTLIERS_SQL,
}
