"""Report tables over case measures and corpus facts.

Each report is one aggregation: a partial aggregate per partition, a shuffle
of the partial rows and a final aggregate, so the data that crosses the
network is bounded by the number of groups, not rows.  Zero-filled tables
join the counts onto a fixed-size label table that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.functions import rules as R
from caselens.operators.clean import CASE_MEASURES_SQL as _M
from caselens.operators.common import with_total
from caselens.operators.medians import exact_median

# Claimed-amount bands, left-closed: (number, label, lower edge, upper edge).
CLAIM_BANDS = (
    (1, "0–1万", 0.0, 10000.0),
    (2, "1–5万", 10000.0, 50000.0),
    (3, "5–10万", 50000.0, 100000.0),
    (4, "10–50万", 100000.0, 500000.0),
    (5, "50万+", 500000.0, float("inf")),
)

# Metric names of the support-rate summary, in report order: count, mean,
# median, minimum, maximum.
SUMMARY_METRICS = ("有效条数", "均值", "中位数", "最小", "最大")

HISTOGRAM_MAX_BINS = 15
HISTOGRAM_CLIP = (0.0, 2.0)


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals half-to-even on the scaled binary value."""
    scale = 10.0 ** digits
    return F.rint(c * scale) / scale


def format_round(c: Column, digits: int) -> Column:
    """Round as ``%.Nf`` does: correct rounding of the exact binary value."""
    return F.regexp_replace(F.format_number(c, digits), ",", "").cast("double")


def band_no(claim: Column) -> Column:
    out = F.lit(None).cast("int")
    for no, _, lo, hi in reversed(CLAIM_BANDS):
        cond = claim >= lo if hi == float("inf") else (claim >= lo) & (claim < hi)
        out = F.when(cond, F.lit(no)).otherwise(out)
    return F.when(claim != float("inf"), out)


def band_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(n, label) for n, label, _, _ in CLAIM_BANDS], "bucket_no int, bucket string")


# -- case-table reports ------------------------------------------------------
def top_causes(measures: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent causes, blanks counted as (空); ties by cause."""
    counts = measures.groupBy(F.col("cause_key").alias("cause")).agg(F.count("*").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("cause")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("cause")))
    return top.select(rank.cast("int").alias("rank"), "cause", "n")


def province_counts(measures: DataFrame) -> DataFrame:
    """Cases per province, blanks counted as (空); most first."""
    counts = measures.groupBy(F.col("province_key").alias("province")).agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("province"))


def claim_bands(measures: DataFrame) -> DataFrame:
    """Cases in each of the five claim bands; empty bands show zero."""
    counts = measures.groupBy(band_no(F.col("claim")).alias("bucket_no")).agg(F.count("*").alias("n"))
    labels = band_labels(measures.sparkSession)
    return (
        F.broadcast(labels)
        .join(counts, "bucket_no", "left")
        .select("bucket_no", "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bucket_no")
    )


def claim_bands_by_cause(measures: DataFrame) -> DataFrame:
    """Cases per cause and claim band, five rows per cause with banded rows."""
    banded = measures.select(F.col("cause_key").alias("cause"), band_no(F.col("claim")).alias("bucket_no")).filter(
        F.col("bucket_no").isNotNull()
    )
    counts = banded.groupBy("cause", "bucket_no").agg(F.count("*").alias("n"))
    causes = counts.select("cause").distinct()
    grid = causes.crossJoin(F.broadcast(band_labels(measures.sparkSession)))
    return grid.join(counts, ["cause", "bucket_no"], "left").select(
        "cause", "bucket_no", "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def outcome_share(measures: DataFrame) -> DataFrame:
    """Each outcome label's count and percentage of all rows (one decimal);
    a blank outcome is (空), and unstripped labels stay apart."""
    key = F.when(F.col("outcome") == "", F.lit("(空)")).otherwise(F.col("outcome"))
    counts = measures.groupBy(key.alias("outcome")).agg(F.count("*").alias("n"))
    return (
        with_total(counts, "n")
        .select("outcome", "n", format_round(F.lit(100.0) * F.col("n") / F.col("_total"), 1).alias("pct"))
        .orderBy(F.desc("n"), F.asc("outcome"))
    )


def win_rate_by(measures: DataFrame, keys: dict) -> DataFrame:
    """Scored rows per group and their mean score, four decimals half-even.
    ``keys`` maps output names to measure columns."""
    scored = measures.filter(F.col("score").isNotNull())
    grouped = scored.groupBy(*[F.col(src).alias(out) for out, src in keys.items()])
    return grouped.agg(
        F.count("*").alias("n"), round_half_even(F.avg("score"), 4).alias("win_rate")
    ).orderBy(*keys)


def win_rate_by_cause(measures: DataFrame) -> DataFrame:
    return win_rate_by(measures, {"cause": "cause_key"})


def win_rate_by_province(measures: DataFrame) -> DataFrame:
    return win_rate_by(measures, {"province": "province_key"})


def win_rate_by_cause_province(measures: DataFrame) -> DataFrame:
    return win_rate_by(measures, {"cause": "cause_key", "province": "province_key"})


def support_rate_summary(measures: DataFrame) -> DataFrame:
    """Count, mean, exact median, minimum and maximum of the uncapped rate,
    as five metric rows."""
    stats = exact_median(measures, F.col("rate"), {"c": F.count("v").cast("double"), "m": F.avg("v"), "lo": F.min("v"), "hi": F.max("v")})
    stats = stats.withColumnRenamed("median", "med").withColumn("c", F.coalesce("c", F.lit(0.0)))
    pairs = ", ".join(f"'{name}', {col}" for name, col in zip(SUMMARY_METRICS, ("c", "m", "med", "lo", "hi")))
    return stats.selectExpr(f"stack({len(SUMMARY_METRICS)}, {pairs}) as (metric, value)")


def support_rate_histogram(measures: DataFrame, max_bins: int = HISTOGRAM_MAX_BINS) -> DataFrame:
    """Rates clipped to [0, 2] in ``min(15, m)`` equal bins between the
    smallest and largest clipped value; no rows when fewer than two rates.

    A value's bin is the number of bin edges at or below it, less one, which
    puts values on an edge where an edges-array search would; the last bin
    includes its right edge.  The one-row range is broadcast."""
    lo_clip, hi_clip = HISTOGRAM_CLIP
    vals = measures.filter(F.col("rate").isNotNull()).select(
        F.least(F.greatest(F.col("rate"), F.lit(lo_clip)), F.lit(hi_clip)).alias("x")
    )
    stats = vals.agg(F.count("*").alias("m"), F.min("x").alias("mn"), F.max("x").alias("mx")).filter(F.col("m") >= 2)
    stats = stats.select(
        F.least(F.col("m"), F.lit(max_bins)).cast("int").alias("bins"),
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    edges = F.transform(F.sequence(F.lit(0), F.col("bins") - 1), lambda j: F.col("lo") + j * F.col("width"))
    span = ["bins", "lo", "hi", "width"]
    binned = vals.crossJoin(F.broadcast(stats)).select(*span, F.size(F.filter(edges, lambda e: e <= F.col("x"))).alias("bin_no"))
    counts = binned.groupBy(*span, "bin_no").agg(F.count("*").alias("n"))
    # All bins in one row, to add the empty ones.
    filled = counts.groupBy(*span).agg(F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("counts"))
    grid = filled.select(F.posexplode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("j", "_"), *span, "counts").select(
        F.try_element_at("counts", F.col("j") + 1).alias("n"),
        (F.col("j") + 1).cast("int").alias("bin_no"),
        (F.col("lo") + F.col("j") * F.col("width")).alias("lo"),
        F.when(F.col("j") == F.col("bins") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("j") + 1) * F.col("width"))
        .alias("hi"),
    )
    return grid.select(
        "bin_no", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    ).orderBy("bin_no")


# -- corpus reports ----------------------------------------------------------
def pair_counts(facts: DataFrame, a: str, b: str) -> DataFrame:
    return facts.groupBy(a, b).agg(F.count("*").alias("n"))


def esign_validity_by_year(corpus_facts: DataFrame) -> DataFrame:
    """Per judgment year: rows, rows naming the e-signature product, and rows
    that discuss its validity."""
    df = corpus_facts.filter(F.col("judgment_date").isNotNull())
    out = df.groupBy(F.year("judgment_date").alias("year")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("main_text").contains(R.ESIGN_TERM)).alias("n_mention"),
        F.count_if(F.col("esign_validity") == R.YES).alias("n_valid"),
    )
    return out.withColumn(
        "valid_share", F.when(F.col("n_mention") > 0, F.col("n_valid") / F.col("n_mention"))
    )


def monthly_judgment_counts(corpus: DataFrame, keyword: str = R.ESIGN_TERM) -> DataFrame:
    """Judgments per month and document type, and how many mention the keyword."""
    df = corpus.filter(F.col("judgment_date").isNotNull())
    return df.groupBy(F.trunc("judgment_date", "month").alias("month"), "doc_type").agg(
        F.count("*").alias("n"), F.count_if(F.coalesce(F.col("text").contains(keyword), F.lit(False))).alias("n_keyword")
    )


def public_notice_rate_by_province(cases: DataFrame) -> DataFrame:
    df = cases.filter(F.col("province").isNotNull())
    return df.groupBy("province").agg(
        F.count("*").alias("n"), F.count_if(F.col("public_notice") == R.YES).alias("n_notice")
    ).withColumn("notice_rate", F.col("n_notice") / F.col("n"))


def trial_days_by_province(cases: DataFrame) -> DataFrame:
    """Per province: judgments with a duration, mean and exact median days,
    and how many durations are negative."""
    df = cases.filter(F.col("province").isNotNull() & F.col("trial_days").isNotNull())
    return df.groupBy("province").agg(
        F.count("*").alias("n"),
        F.avg("trial_days").alias("mean_days"),
        F.median("trial_days").cast("double").alias("median_days"),
        F.count_if(F.col("trial_days") < 0).alias("n_negative"),
    )


QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_quantiles(df: DataFrame, col: str, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles: one mergeable summary per partition, so
    the rank error is at most n / accuracy without sorting the column."""
    vals = df.filter(F.col(col).isNotNull())
    q = vals.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))
    return q.filter(F.col("q").isNotNull()).select(
        F.posexplode("q").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value"
    )


def support_rate_outliers(cases: DataFrame, factor: float = 2.0) -> DataFrame:
    return cases.filter(F.col("support_rate") > factor).select(
        "source_file", "claim_amount", "judgment_amount", "support_rate", "claim_snippet"
    )


# -- reference SQL (DuckDB) ----------------------------------------------------
_BANDS_SQL = """
SELECT * FROM (VALUES (1, '0–1万', 0.0, 10000.0), (2, '1–5万', 10000.0, 50000.0),
  (3, '5–10万', 50000.0, 100000.0), (4, '10–50万', 100000.0, 500000.0),
  (5, '50万+', 500000.0, 'inf'::DOUBLE)) AS b(bucket_no, bucket, lo, hi)
"""

TOP_CAUSES_SQL = f"""
WITH m AS ({_M}), c AS (SELECT cause_key AS cause, count(*) AS n FROM m GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, cause) AS INTEGER) AS rank, cause, CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, cause LIMIT 10
"""

PROVINCE_COUNTS_SQL = f"""
WITH m AS ({_M})
SELECT province_key AS province, CAST(count(*) AS BIGINT) AS n FROM m GROUP BY 1 ORDER BY n DESC, province
"""

CLAIM_BANDS_SQL = f"""
WITH m AS ({_M}), b AS ({_BANDS_SQL})
SELECT CAST(b.bucket_no AS INTEGER) AS bucket_no, b.bucket,
       CAST(count(m.claim) AS BIGINT) AS n
FROM b LEFT JOIN m ON m.claim >= b.lo AND (m.claim < b.hi OR (b.bucket_no = 5 AND m.claim < 'inf'::DOUBLE))
GROUP BY 1, 2 ORDER BY 1
"""

CLAIM_BANDS_BY_CAUSE_SQL = f"""
WITH m AS ({_M}), b AS ({_BANDS_SQL}),
banded AS (SELECT m.cause_key AS cause, b.bucket_no FROM m JOIN b
           ON m.claim >= b.lo AND (m.claim < b.hi OR (b.bucket_no = 5 AND m.claim < 'inf'::DOUBLE))),
causes AS (SELECT DISTINCT cause FROM banded)
SELECT c.cause, CAST(b.bucket_no AS INTEGER) AS bucket_no, b.bucket,
       CAST((SELECT count(*) FROM banded x WHERE x.cause = c.cause AND x.bucket_no = b.bucket_no) AS BIGINT) AS n
FROM causes c CROSS JOIN b
"""

OUTCOME_SHARE_SQL = f"""
WITH m AS ({_M}), c AS (SELECT CASE WHEN outcome = '' THEN '(空)' ELSE outcome END AS outcome, count(*) AS n
                        FROM m GROUP BY 1)
SELECT outcome, CAST(n AS BIGINT) AS n,
       CAST(printf('%.1f', 100.0 * n / (SELECT sum(n) FROM c)) AS DOUBLE) AS pct
FROM c ORDER BY n DESC, outcome
"""

WIN_RATE_BY_CAUSE_SQL = f"""
WITH m AS ({_M})
SELECT cause_key AS cause, CAST(count(*) AS BIGINT) AS n, round_even(avg(score) * 1e4, 0) / 1e4 AS win_rate
FROM m WHERE score IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WIN_RATE_BY_PROVINCE_SQL = f"""
WITH m AS ({_M})
SELECT province_key AS province, CAST(count(*) AS BIGINT) AS n, round_even(avg(score) * 1e4, 0) / 1e4 AS win_rate
FROM m WHERE score IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WIN_RATE_BY_CAUSE_PROVINCE_SQL = f"""
WITH m AS ({_M})
SELECT cause_key AS cause, province_key AS province, CAST(count(*) AS BIGINT) AS n,
       round_even(avg(score) * 1e4, 0) / 1e4 AS win_rate
FROM m WHERE score IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

SUPPORT_RATE_SUMMARY_SQL = f"""
WITH m AS ({_M}), r AS (SELECT rate FROM m WHERE rate IS NOT NULL)
SELECT * FROM (VALUES
  ('有效条数', (SELECT CAST(count(*) AS DOUBLE) FROM r)),
  ('均值', (SELECT avg(rate) FROM r)),
  ('中位数', (SELECT median(rate) FROM r)),
  ('最小', (SELECT min(rate) FROM r)),
  ('最大', (SELECT max(rate) FROM r))) AS t(metric, value)
"""

SUPPORT_RATE_HISTOGRAM_SQL = f"""
WITH m AS ({_M}), v AS (SELECT least(greatest(rate, 0.0), 2.0) AS x FROM m WHERE rate IS NOT NULL),
s AS (SELECT CAST(least(count(*), 15) AS INTEGER) AS bins,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v HAVING count(*) >= 2),
e AS (SELECT j, s.lo + j * ((s.hi - s.lo) / s.bins) AS edge, s.bins, s.hi FROM s, range(0, 15) t(j) WHERE j < s.bins),
binned AS (SELECT (SELECT count(*) FROM e WHERE e.edge <= v.x) AS bin_no FROM v, s)
SELECT CAST(e.j + 1 AS INTEGER) AS bin_no, e.edge AS lo,
       CASE WHEN e.j = e.bins - 1 THEN e.hi ELSE (SELECT e2.edge FROM e e2 WHERE e2.j = e.j + 1) END AS hi,
       CAST((SELECT count(*) FROM binned b WHERE b.bin_no = e.j + 1) AS BIGINT) AS n
FROM e ORDER BY 1
"""


def export_batch_summary(case_export: DataFrame) -> DataFrame:
    """Quality of each export batch: rows, distinct files, rows whose
    thirteen fields are all blank (pages that failed to parse) and rows that
    repeat another row of the batch exactly."""
    from caselens.operators.clean import CASE_FIELDS, EXPORT_COLUMNS, clean_value

    blank = F.lit(True)
    for c in CASE_FIELDS:
        blank = blank & (clean_value(F.col(c)) == "")
    per_row = case_export.groupBy(*EXPORT_COLUMNS).agg(F.count("*").alias("_copies"))
    return per_row.groupBy("exported_at").agg(
        F.sum("_copies").alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.sum(F.when(blank, F.col("_copies")).otherwise(0)).alias("n_blank_rows"),
        F.sum(F.col("_copies") - 1).alias("n_repeated_rows"),
    )


def win_rate_by_court_level(case_export: DataFrame) -> DataFrame:
    """Scored cases and mean plaintiff-win score per court level (supreme,
    high, intermediate, basic, specialised; blank courts as (空))."""
    from caselens.functions.text import strip
    from caselens.operators.clean import BLANK_LABEL, is_blank, score_outcomes
    from caselens.operators.listing import court_level

    court = strip(F.col("court"))
    level = F.when(is_blank(F.col("court")) | (court == ""), F.lit(BLANK_LABEL)).otherwise(court_level(court))
    scored = score_outcomes(case_export.withColumn("court_level", level))
    return win_rate_by(scored, {"court_level": "court_level"})
