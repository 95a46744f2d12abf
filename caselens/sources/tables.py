"""Scans of the collection tables stored as Parquet.

Each table lives at ``{folder}/{name}.parquet`` (a file or a folder of part
files).  Readers only name the table; Catalyst prunes the columns a query
uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns every reader may rely on, per table.
TABLE_COLUMNS = {
    "listing": ["ordinal", "case_no", "court", "judgment_date", "list_title", "link"],
    "hits": ["run_id", "page_no", "row_no", "captured_at", "cells", "link_text", "href"],
    "result_pages": ["run_id", "page_no", "saved_at", "html"],
    "page_store": ["source_file", "url", "html", "size_bytes", "stored_at"],
    "fetch_attempts": ["attempt_id", "ordinal", "attempt", "url", "final_url", "fetched_at", "html"],
    "corpus": ["source_file", "text", "case_type", "doc_type", "judgment_date"],
    "case_export": [
        "case_no", "cause", "claim_amount", "judgment_amount", "support_rate", "outcome",
        "court", "province", "trial_days", "defendant_absent", "esign_validity",
        "plaintiff_counsel", "public_notice", "source_file", "title", "exported_at",
    ],
    "case_archive": [
        "case_no", "cause", "claim_amount", "judgment_amount", "support_rate", "outcome",
        "court", "province", "trial_days", "defendant_absent", "esign_validity",
        "plaintiff_counsel", "public_notice", "source_file", "title", "exported_at",
    ],
    "saved_pages": ["source_file", "html", "size_bytes", "stored_at"],
    "review_labels": ["source_file", "reviewer", "reviewed_at", "checked_outcome", "checked_claim_amount"],
}


def table_path(folder: str, name: str) -> str:
    sep = "" if folder.endswith("/") else "/"
    return f"{folder}{sep}{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one collection table; fail early if a required column is missing."""
    df = spark.read.parquet(table_path(folder, name))
    missing = [c for c in TABLE_COLUMNS.get(name, []) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*TABLE_COLUMNS[name]) if name in TABLE_COLUMNS else df
