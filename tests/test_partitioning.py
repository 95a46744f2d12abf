"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from caselens.operators import clean, ingest, listing, reports
from caselens.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_listing_and_ingest_independent_of_partitioning(spark, sf01):
    hits = read_table(spark, sf01, "hits")
    lst = read_table(spark, sf01, "listing")
    att = read_table(spark, sf01, "fetch_attempts")
    store = read_table(spark, sf01, "page_store")
    for a, b in [(hits.coalesce(1), hits.repartition(7))]:
        assert _rows(listing.dedupe_listing(a)) == _rows(listing.dedupe_listing(b))
        assert _rows(listing.build_listing(a, 3)) == _rows(listing.build_listing(b, 3))
    one = ingest.ingest_status(lst.coalesce(1), att.coalesce(1), store.coalesce(1))
    many = ingest.ingest_status(lst.repartition(7), att.repartition(5), store.repartition(3))
    assert _rows(one) == _rows(many)


def test_reports_independent_of_partitioning(spark, sf01):
    ce = read_table(spark, sf01, "case_export")
    for report in (reports.claim_bands, reports.support_rate_histogram, reports.top_causes, reports.outcome_share):
        assert _rows(report(clean.case_measures(ce.coalesce(1)))) == _rows(report(clean.case_measures(ce.repartition(7))))
