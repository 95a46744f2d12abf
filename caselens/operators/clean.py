"""Cleaning an exported case table and deriving report measures.

An exported case table holds every value as a string, with the debris of
earlier tools: ``nan``/``None`` cells, amounts with thousands separators,
rates written with a decimal comma, padded outcome labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.rules import LOSS, PARTIAL, WIN
from caselens.functions.text import strip

# The thirteen case fields, in the order of the published table.
CASE_FIELDS = (
    "case_no", "cause", "claim_amount", "judgment_amount", "support_rate", "outcome", "court",
    "province", "trial_days", "defendant_absent", "esign_validity", "plaintiff_counsel", "public_notice",
)
EXPORT_COLUMNS = (*CASE_FIELDS, "source_file", "title", "exported_at")

# Cells that a reader of exported tables treats as missing (the usual NA
# spellings of spreadsheet and dataframe tools).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
BLANK_LABEL = "(空)"  # group key of a blank cause, province or outcome

# A plain or exponent-form decimal number, nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

OUTCOME_SCORES = ((WIN, 1.0), (PARTIAL, 0.5), (LOSS, 0.0))


def is_blank(c: Column) -> Column:
    return c.isNull() | c.isin(*NA_TOKENS)


def read_number(c: Column) -> Column:
    """A decimal number in plain or exponent form, else NULL."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def clean_value(c: Column) -> Column:
    """Whole-cell nan, NaN and None become empty; then white space is
    stripped; then nan and NaT become empty.  The order matters: ' nan '
    ends blank but ' None ' ends as None."""
    first = F.when(c.isin("nan", "NaN", "None"), F.lit("")).otherwise(F.coalesce(c, F.lit("")))
    stripped = strip(first)
    return F.when(stripped.isin("nan", "NaT"), F.lit("")).otherwise(stripped)


def conform_cases(df: DataFrame, keep_snippet: bool = False) -> DataFrame:
    """Fixed column order: missing fields become blanks, extra columns go."""
    keep = [*CASE_FIELDS, "source_file", "title"]
    if keep_snippet:
        keep.append("claim_snippet")
    return df.select(*[F.col(c) if c in df.columns else F.lit("").alias(c) for c in keep])


def export_cases(case_export: DataFrame, at: str) -> DataFrame:
    """The publishable table: conformed columns, cleaned strings and one
    export time on every row.  Nothing is filtered or deduplicated."""
    df = conform_cases(case_export)
    return df.select(*[clean_value(F.col(c)).alias(c) for c in df.columns], F.lit(at).alias("exported_at"))


def case_measures(case_export: DataFrame, *keep: str) -> DataFrame:
    """Report measures per exported row: blank-aware group keys, numeric
    claim and rate, and the outcome score (1 win, 0.5 partial, 0 loss), after
    the columns ``keep``."""
    def key(c):
        return F.when(is_blank(F.col(c)), F.lit(BLANK_LABEL)).otherwise(F.col(c))

    claim_text = F.regexp_replace(F.col("claim_amount"), ",", "")
    outcome = F.col("outcome")
    stripped = strip(outcome)
    score = F.lit(None).cast("double")
    for label, value in reversed(OUTCOME_SCORES):
        score = F.when(stripped == label, F.lit(value)).otherwise(score)
    return case_export.select(
        *keep,
        "source_file",
        key("cause").alias("cause_key"),
        key("province").alias("province_key"),
        F.when(is_blank(outcome), F.lit("")).otherwise(outcome).alias("outcome"),
        F.when(is_blank(F.col("claim_amount")), F.lit(None)).otherwise(read_number(claim_text)).alias("claim"),
        F.when(is_blank(F.col("support_rate")), F.lit(None)).otherwise(read_number(F.col("support_rate"))).alias("rate"),
        F.when(is_blank(outcome), F.lit(None)).otherwise(score).alias("score"),
    )


# Reference SQL (DuckDB) for the measures, shared by the report statements.
_NA_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_NUM_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
CASE_MEASURES_SQL = f"""
SELECT source_file,
  CASE WHEN cause IS NULL OR cause IN ({_NA_SQL}) THEN '(空)' ELSE cause END AS cause_key,
  CASE WHEN province IS NULL OR province IN ({_NA_SQL}) THEN '(空)' ELSE province END AS province_key,
  CASE WHEN outcome IS NULL OR outcome IN ({_NA_SQL}) THEN '' ELSE outcome END AS outcome,
  CASE WHEN claim_amount IS NULL OR claim_amount IN ({_NA_SQL}) THEN NULL
       WHEN regexp_matches(replace(claim_amount, ',', ''), {_NUM_SQL})
       THEN CAST(replace(claim_amount, ',', '') AS DOUBLE) END AS claim,
  CASE WHEN support_rate IS NULL OR support_rate IN ({_NA_SQL}) THEN NULL
       WHEN regexp_matches(support_rate, {_NUM_SQL}) THEN CAST(support_rate AS DOUBLE) END AS rate,
  CASE regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')
       WHEN '原告胜诉' THEN 1.0 WHEN '部分胜诉' THEN 0.5 WHEN '败诉' THEN 0.0 END AS score
FROM case_export
"""


# -- single cleaning steps -----------------------------------------------------
def clean_strings(df: DataFrame) -> DataFrame:
    """Apply ``clean_value`` to every column."""
    return df.select(*[clean_value(F.col(c)).alias(c) for c in df.columns])


def stamp_export(df: DataFrame, at: str) -> DataFrame:
    """One export time, ``yyyy-MM-dd HH:mm:ss``, on every row."""
    return df.withColumn("exported_at", F.lit(at))


def coerce_measures(df: DataFrame) -> DataFrame:
    """Numeric claim (ASCII commas removed) and rate (commas kept)."""
    claim = F.regexp_replace(F.col("claim_amount"), ",", "")
    return df.withColumns({
        "claim": F.when(is_blank(F.col("claim_amount")), F.lit(None)).otherwise(read_number(claim)),
        "rate": F.when(is_blank(F.col("support_rate")), F.lit(None)).otherwise(read_number(F.col("support_rate"))),
    })


def label_blanks(df: DataFrame, cols=("cause", "province", "outcome")) -> DataFrame:
    """Blank group keys become (空)."""
    return df.withColumns({c: F.when(is_blank(F.col(c)), F.lit(BLANK_LABEL)).otherwise(F.col(c)) for c in cols})


def score_outcomes(df: DataFrame, outcome: str = "outcome") -> DataFrame:
    """Stripped outcome to 1.0 (win), 0.5 (partial) or 0.0 (loss)."""
    stripped = strip(F.col(outcome))
    score = F.lit(None).cast("double")
    for label, value in OUTCOME_SCORES:
        score = F.when(stripped == label, F.lit(value)).otherwise(score)
    return df.withColumn("score", score)
