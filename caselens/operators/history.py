"""What the case table said at any past export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.operators.clean import CASE_FIELDS, EXPORT_COLUMNS, clean_value

VALUES = (*CASE_FIELDS, "title")


def case_history(*exports: DataFrame) -> DataFrame:
    """One row for each file and period in which its values stayed the same.

    Rows with one export time are a batch, and a batch replaces the rows of the
    files that it holds.  If it has several rows of a file, the last in text
    order counts.  Returns ``source_file``, ``valid_from`` and ``valid_to`` (the
    export times that began and ended the period, null if it goes on), the
    values, and ``changed``, the columns that differ from the period before."""
    rows = reduce(DataFrame.unionByName, [x.select(*EXPORT_COLUMNS) for x in exports])
    rows = rows.select(*[clean_value(F.col(c)).alias(c) for c in EXPORT_COLUMNS])
    # Repeated rows fold into one before they are sent anywhere.
    kept = rows.groupBy("source_file", "exported_at").agg(F.max(F.struct(*VALUES)).alias("now"))
    by_time = Window.partitionBy("source_file").orderBy("exported_at")
    before = kept.withColumn("before", F.lag("now").over(by_time))
    differing = F.array_compact(F.array(*[F.when(F.col(f"now.{c}") != F.col(f"before.{c}"), F.lit(c)) for c in VALUES]))
    begun = before.withColumn("changed", differing).filter(F.col("before").isNull() | (F.size("changed") > 0))
    return begun.select("source_file", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(by_time).alias("valid_to"), "now.*", "changed")


def as_of(history: DataFrame, at: str) -> DataFrame:
    """The case table as it stood at a time, one row for each file known then."""
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(held).select("source_file", *VALUES)


CASE_TABLE_HISTORY_SQL = f"""
WITH every AS (
  SELECT {', '.join(EXPORT_COLUMNS)} FROM case_export UNION ALL SELECT {', '.join(EXPORT_COLUMNS)} FROM case_archive
), stripped AS (
  SELECT {', '.join(f"CASE WHEN {c} IN ('nan', 'NaN', 'None') THEN '' ELSE regexp_replace(coalesce({c}, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') END AS {c}" for c in EXPORT_COLUMNS)} FROM every
), clean AS (
  SELECT {', '.join(f"CASE WHEN {c} IN ('nan', 'NaT') THEN '' ELSE {c} END AS {c}" for c in EXPORT_COLUMNS)} FROM stripped
), kept AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY source_file, exported_at ORDER BY {', '.join(f'{c} DESC' for c in VALUES)}) = 1
), compared AS (
  SELECT *, lag(exported_at) OVER w IS NULL AS new,
    list_filter([{', '.join(f"CASE WHEN {c} <> lag({c}) OVER w THEN '{c}' END" for c in VALUES)}], lambda x: x IS NOT NULL) AS changed
  FROM kept WINDOW w AS (PARTITION BY source_file ORDER BY exported_at)
)
SELECT source_file, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY source_file ORDER BY exported_at) AS valid_to, {', '.join(VALUES)}, changed
FROM compared WHERE new OR len(changed) > 0
"""
