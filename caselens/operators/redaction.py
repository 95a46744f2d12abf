"""Party names in judgments replaced by neutral labels, so that texts can be
shared.  All of it is SQL expressions on one row at a time: no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.rules import claim_snippet
from caselens.functions.text import blank_to_null, col_of, main_text, strip

# A line that names a party, and the name after the colon.
PARTY_LINE = r"(?md)^(?:原告|被告|上诉人|被上诉人|第三人|申请人|被申请人)[：:]([^，,。；;（(\n]*)"
LABEL = "当事人"


def with_party_names(rows: DataFrame, text: str) -> DataFrame:
    """Add ``names``, the parties that the lines of column ``text`` introduce,
    in their order, and ``any_name``, a pattern that finds them.  Names of one
    character are left out."""
    found = F.transform(F.regexp_extract_all(text, F.lit(PARTY_LINE), 1), strip)
    rows = rows.withColumn("names", F.array_distinct(F.filter(found, lambda x: F.length(x) >= 2)))
    longest_first = F.array_sort("names", lambda a, b: F.length(b) - F.length(a))
    quoted = F.transform(longest_first, lambda x: F.regexp_replace(x, r"(\p{Punct})", r"\\$1"))
    return rows.withColumn("any_name", F.array_join(quoted, "|"))


def names_replaced(text: Column | str) -> Column:
    """``text`` with each name of ``with_party_names`` replaced by its label,
    wherever it occurs: the longest first where several begin, so a label is
    never part of another name."""
    text = col_of(text)
    labels = F.transform(F.regexp_extract_all(text, F.col("any_name"), 0), lambda x: F.concat(F.lit(LABEL), F.array_position("names", x).cast("string")))
    between = F.split(text, F.col("any_name"), -1)
    replaced = F.array_join(F.zip_with(between, F.concat(labels, F.array(F.lit(""))), lambda x, label: F.concat(x, label)), "")
    return F.when(F.size("names") > 0, replaced).otherwise(text)


def redact_party_names(corpus: DataFrame) -> DataFrame:
    """source_file, redacted_text (NULL for a NULL text) and n_parties."""
    rows = with_party_names(corpus.select("source_file", "text", main_text("text").alias("main")), "main")
    return rows.select("source_file", F.when(F.col("text").isNotNull(), names_replaced("main")).alias("redacted_text"), F.size("names").cast("bigint").alias("n_parties"))


def with_shared_columns(docs: DataFrame) -> DataFrame:
    """Parsed pages with ``page_text`` get ``shared_title`` and
    ``shared_snippet``, in which labels stand for the parties, and
    ``n_parties``.  Names come from the whole page, as some pages introduce the
    parties outside the main text; the snippet is cut after names were
    replaced, so none is left half cut."""
    rows = with_party_names(docs.withColumn("lines", main_text("page_text")), "lines")
    snippet = claim_snippet(F.col("shared_text"))
    rows = rows.withColumn("shared_text", names_replaced("text")).withColumn("shared_title", blank_to_null(names_replaced("title")))
    return rows.withColumn("shared_snippet", blank_to_null(snippet)).withColumn("n_parties", F.size("names").cast("bigint"))
