"""Physical plans keep their intended shape: rule and report queries run
without Python, filters reach the Parquet scan and only needed columns are
read."""

from __future__ import annotations

import pytest

from caselens.plans import queries


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("name", [
    "parse_corpus_cases", "claim_amounts", "outcome_labels", "case_measures", "win_rate_by_cause",
    "claim_bands", "support_rate_histogram", "dedupe_listing", "plan_page_fetches", "ingest_status",
    "fetch_retry_stats", "court_listing_counts",
])
def test_no_python_in_rule_and_report_plans(spark, sf01, name):
    plan = _plan(getattr(queries, name)(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_search_filters_reach_the_scan(spark, sf01):
    plan = _plan(queries.search_corpus(spark, sf01))
    for pushed in ("StringContains(text,", "EqualTo(case_type,", "EqualTo(doc_type,", "GreaterThanOrEqual(judgment_date,",
                   "LessThanOrEqual(judgment_date,"):
        assert pushed in plan, pushed


def test_reports_read_only_needed_columns(spark, sf01):
    plan = _plan(queries.win_rate_by_cause(spark, sf01))
    assert "ReadSchema: struct<cause:string,outcome:string>" in plan


def test_reports_aggregate_before_the_shuffle(spark, sf01):
    plan = _plan(queries.court_level_mix(spark, sf01))
    assert "partial_count" in plan


@pytest.mark.parametrize("name", ["ingest_status", "ingest_totals", "failure_log", "fetch_retry_stats", "fetch_latency_by_entry"])
def test_page_bodies_stay_out_of_fetch_aggregates(spark, sf01, name):
    plan = _plan(getattr(queries, name)(spark, sf01))
    assert not [x for x in plan.splitlines() if ("Aggregate" in x or "Sort " in x) and "html" in x]


def test_report_overview_scans_once_per_report(spark, sf01):
    from caselens.plans import queries

    initial = _plan(queries.analyze_cases(spark, sf01)).split("== Initial Plan ==")[-1]
    assert initial.count("FileScan") <= 11


def test_page_bodies_are_not_shuffled(spark, sf01):
    executed = queries.parse_cases(spark, sf01)._jdf.queryExecution().executedPlan()
    exchange = _plan(queries.parse_cases(spark, sf01)).split("Exchange ")[1]
    assert executed.toString().count("Exchange ") == 1
    # Below the exchange pages are parsed and folded; html is no column of what is folded.
    folded = exchange[exchange.index("partial_min(") :].split("\n")[0]
    assert "html" not in folded and "claim_amount" in folded
