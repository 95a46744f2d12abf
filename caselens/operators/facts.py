"""Documents to case facts.

Each ``with_*`` adds one column computed from a text column with built-in
expressions only, so every fact of a table is one projection that runs next
to the scan with no shuffle.  ``case_facts`` adds them all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions import rules as R
from caselens.functions.text import first_docket, main_text


def with_main_text(df: DataFrame, source: str = "text", out: str = "main_text") -> DataFrame:
    return df.withColumn(out, main_text(source))


def fact_columns(text: str = "main_text", court: str | None = None) -> dict:
    """Column expressions for every text fact, by output name."""
    t = F.col(text)
    claim = R.claim_amount(t)
    judgment = R.judgment_amount(t)
    cols = {
        "claim_amount": claim,
        "judgment_amount": judgment,
        "support_rate": R.support_rate(F.col("claim_amount"), F.col("judgment_amount")),
        "outcome": R.outcome(t),
        "trial_days": R.trial_days(t),
        "defendant_absent": R.defendant_absent(t),
        "esign_validity": R.term_validity(t),
        "plaintiff_counsel": R.plaintiff_counsel(t),
        "public_notice": R.public_notice(t),
        "claim_snippet": R.claim_snippet(t),
    }
    if court is not None:
        cols["province"] = R.province(F.col(court))
    return cols


def with_case_facts(df: DataFrame, text: str = "main_text", court: str | None = None) -> DataFrame:
    """Add all facts; the support rate reads the two amounts just added."""
    cols = fact_columns(text, court)
    rate = cols.pop("support_rate")
    return df.withColumns({"claim_amount": cols.pop("claim_amount"),
                           "judgment_amount": cols.pop("judgment_amount")}).withColumns(
        {"support_rate": rate, **cols}
    )


def corpus_text(corpus: DataFrame) -> DataFrame:
    """Corpus rows with their main text (CR LF folded, NULL as empty)."""
    return with_main_text(corpus)


def claim_amounts(corpus: DataFrame) -> DataFrame:
    t = F.col("main_text")
    return corpus_text(corpus).select("source_file", R.claim_amount(t).alias("claim_amount"))


def judgment_amounts(corpus: DataFrame) -> DataFrame:
    t = F.col("main_text")
    return corpus_text(corpus).select("source_file", R.judgment_amount(t).alias("judgment_amount"))


def support_rates(corpus: DataFrame) -> DataFrame:
    t = F.col("main_text")
    amounts = corpus_text(corpus).select(
        "source_file", R.claim_amount(t).alias("claim_amount"), R.judgment_amount(t).alias("judgment_amount")
    )
    return amounts.withColumn("support_rate", R.support_rate(F.col("claim_amount"), F.col("judgment_amount")))


def _single(corpus: DataFrame, name: str, expr_fn) -> DataFrame:
    return corpus_text(corpus).select("source_file", expr_fn(F.col("main_text")).alias(name))


def outcome_labels(corpus: DataFrame) -> DataFrame:
    return _single(corpus, "outcome", R.outcome)


def trial_days(corpus: DataFrame) -> DataFrame:
    return _single(corpus, "trial_days", R.trial_days)


def defendant_absence(corpus: DataFrame) -> DataFrame:
    return _single(corpus, "defendant_absent", R.defendant_absent)


def esign_validity(corpus: DataFrame, term: str = R.ESIGN_TERM, before: int = 30, after: int = 80) -> DataFrame:
    return _single(corpus, "esign_validity", lambda t: R.term_validity(t, term, before, after))


def plaintiff_counsel(corpus: DataFrame) -> DataFrame:
    return _single(corpus, "plaintiff_counsel", R.plaintiff_counsel)


def public_notice(corpus: DataFrame) -> DataFrame:
    return _single(corpus, "public_notice", R.public_notice)


def claim_snippets(corpus: DataFrame, keyword: str = R.SNIPPET_KEYWORD, length: int = R.SNIPPET_LENGTH) -> DataFrame:
    return _single(corpus, "claim_snippet", lambda t: R.claim_snippet(t, keyword, length))


CORPUS_CASE_COLUMNS = (
    "source_file", "case_no", "court", "province", "claim_amount", "judgment_amount", "support_rate",
    "outcome", "trial_days", "defendant_absent", "esign_validity", "plaintiff_counsel", "public_notice",
    "claim_snippet",
)


def parse_corpus_cases(corpus: DataFrame) -> DataFrame:
    """All case facts of each plain-text judgment in one projection.

    The court is the first line of the text when it names a court (法院); the
    docket number is the first one in the text."""
    t = F.col("main_text")
    first_line = F.substring_index(t, "\n", 1)
    base = corpus_text(corpus).select(
        "source_file",
        "main_text",
        first_docket(t).alias("case_no"),
        F.when(first_line.contains("法院"), first_line).alias("court"),
    )
    return with_case_facts(base, "main_text", court="court").select(*CORPUS_CASE_COLUMNS)


def search_corpus(
    corpus: DataFrame,
    keyword: str = R.ESIGN_TERM,
    case_type: str | None = "民事案件",
    doc_type: str | None = "判决书",
    start: str | None = "2000-01-01",
    end: str | None = "2026-03-28",
) -> DataFrame:
    """Judgments matching a search: literal keyword in the text, case type,
    document type and an inclusive judgment-date range.  A NULL parameter
    places no condition; simple mode passes only the keyword.  The equality
    and range conditions reach the Parquet scan as pushed filters."""
    cond = F.col("text").contains(keyword)
    if case_type is not None:
        cond = cond & (F.col("case_type") == case_type)
    if doc_type is not None:
        cond = cond & (F.col("doc_type") == doc_type)
    if start is not None:
        cond = cond & (F.col("judgment_date") >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("judgment_date") <= F.to_date(F.lit(end)))
    return corpus.filter(cond).select(
        "source_file", "case_type", "doc_type", "judgment_date"
    )


# -- reference SQL (DuckDB) ----------------------------------------------------
_MAIN_TEXT_SQL = (
    "SELECT *, replace(replace(coalesce(text, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS t FROM corpus"
)

OUTCOME_LABELS_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL}), w AS (SELECT *, strpos(t, '驳回诉讼请求') AS p FROM c)
SELECT source_file, CASE
  WHEN contains(t, '驳回原告') AND contains(t, '全部诉讼请求') THEN '败诉'
  WHEN p > 0 AND contains(substring(t, greatest(1, p - 20), p + 40 - greatest(1, p - 20)), '全部') THEN '败诉'
  WHEN contains(t, '全部支持') OR contains(t, '全额支持') THEN '原告胜诉'
  WHEN contains(t, '部分支持') OR contains(t, '部分予以支持') OR contains(t, '部分诉请') THEN '部分胜诉'
  WHEN contains(t, '驳回') AND contains(t, '诉讼请求') THEN '败诉'
  ELSE '无法判断' END AS outcome
FROM w
"""

PUBLIC_NOTICE_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL})
SELECT source_file, CASE WHEN contains(t, '公告送达') THEN '是' ELSE '否' END AS public_notice FROM c
"""

ESIGN_VALIDITY_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL}), w AS (
  SELECT source_file, CASE WHEN strpos(t, '腾讯电子签') > 0 THEN
    substring(t, greatest(1, strpos(t, '腾讯电子签') - 30),
              strpos(t, '腾讯电子签') + 80 - greatest(1, strpos(t, '腾讯电子签') - 30)) END AS win FROM c)
SELECT source_file, CASE WHEN win IS NOT NULL
  AND regexp_matches(win, '效力|有效|合法|真实性|认可|认定')
  AND NOT regexp_matches(win, '无效|不予认定|不认可|没有效力') THEN '是' ELSE '否' END AS esign_validity
FROM w
"""

CLAIM_SNIPPETS_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL}), w AS (SELECT source_file, t, strpos(t, '诉讼请求') AS p FROM c)
SELECT source_file, CASE WHEN p = 0 THEN NULL
  WHEN length(t) - p + 1 > 200 THEN substring(t, p, 200) || '…'
  ELSE substring(t, p, length(t) - p + 1) END AS claim_snippet
FROM w
"""

MONTHLY_JUDGMENT_COUNTS_SQL = """
SELECT CAST(date_trunc('month', judgment_date) AS DATE) AS month, doc_type, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE contains(text, '腾讯电子签')) AS BIGINT) AS n_keyword
FROM corpus WHERE judgment_date IS NOT NULL GROUP BY 1, 2
"""

SEARCH_CORPUS_SQL = """
SELECT source_file, case_type, doc_type, judgment_date FROM corpus
WHERE contains(text, '腾讯电子签') AND case_type = '民事案件' AND doc_type = '判决书'
  AND judgment_date BETWEEN DATE '2000-01-01' AND DATE '2026-03-28'
"""

DEFENDANT_ABSENCE_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL})
SELECT source_file, CASE
  WHEN regexp_matches(t, '被告[^。;；]{{0,50}}(缺席|未到庭)') OR contains(t, '缺席判决') THEN '是'
  WHEN regexp_matches(t, '被告[^。;；]{{0,50}}到庭') OR contains(t, '未缺席') THEN '否'
  ELSE '无法判断' END AS defendant_absent
FROM c
"""


# -- one fact per call, on any table with a text column --------------------------
def with_claim_amount(docs: DataFrame, text: str = "main_text", keywords=R.CLAIM_KEYWORDS,
                      size: int = R.CLAIM_WINDOW) -> DataFrame:
    return docs.withColumn("claim_amount", R.claim_amount(F.col(text), keywords, size))


def with_judgment_amount(docs: DataFrame, text: str = "main_text", keywords=R.JUDGMENT_KEYWORDS,
                         size: int = R.JUDGMENT_WINDOW) -> DataFrame:
    return docs.withColumn("judgment_amount", R.judgment_amount(F.col(text), keywords, size))


def with_support_rate(cases: DataFrame) -> DataFrame:
    return cases.withColumn("support_rate", R.support_rate(F.col("claim_amount"), F.col("judgment_amount")))


def with_outcome(docs: DataFrame, text: str = "main_text") -> DataFrame:
    return docs.withColumn("outcome", R.outcome(F.col(text)))


def with_province(cases: DataFrame, court: str = "court", names=R.PROVINCES) -> DataFrame:
    return cases.withColumn("province", R.province(F.col(court), names))


def with_trial_days(docs: DataFrame, text: str = "main_text") -> DataFrame:
    return docs.withColumn("trial_days", R.trial_days(F.col(text)))


def with_defendant_absent(docs: DataFrame, text: str = "main_text") -> DataFrame:
    return docs.withColumn("defendant_absent", R.defendant_absent(F.col(text)))


def with_term_validity(docs: DataFrame, text: str = "main_text", term: str = R.ESIGN_TERM, before: int = 30,
                       after: int = 80, out: str = "esign_validity") -> DataFrame:
    return docs.withColumn(out, R.term_validity(F.col(text), term, before, after))


def with_plaintiff_counsel(docs: DataFrame, text: str = "main_text") -> DataFrame:
    return docs.withColumn("plaintiff_counsel", R.plaintiff_counsel(F.col(text)))


def with_public_notice(docs: DataFrame, text: str = "main_text") -> DataFrame:
    return docs.withColumn("public_notice", R.public_notice(F.col(text)))


def with_snippet(docs: DataFrame, text: str = "main_text", keyword: str = R.SNIPPET_KEYWORD,
                 length: int = R.SNIPPET_LENGTH) -> DataFrame:
    return docs.withColumn("claim_snippet", R.claim_snippet(F.col(text), keyword, length))

# Amounts: every match in a keyword window, commas dropped, full-width digits
# folded, the first value above zero.  RE2 needs explicit Unicode white space.
_AMOUNT_RE = r"([0-9０-９,，]+\.?[0-9０-９]*)[\s\p{Z}\x{85}\x{1c}-\x{1f}]*元"


def _first_amount_sql(window: str) -> str:
    values = (
        f"list_transform(regexp_extract_all({window}, '{_AMOUNT_RE}', 1), "
        "lambda x: TRY_CAST(translate(replace(replace(x, ',', ''), '，', ''), '０１２３４５６７８９', '0123456789') AS DOUBLE))"
    )
    return f"list_filter({values}, lambda v: v > 0)[1]"


def _keyword_amount_sql(keywords, size: int) -> str:
    parts = [
        f"CASE WHEN strpos(t, '{kw}') > 0 THEN {_first_amount_sql(f'substring(t, strpos(t, {chr(39)}{kw}{chr(39)}), {size})')} END"
        for kw in keywords
    ]
    return "coalesce(" + ", ".join(parts) + ")"


_CLAIM_SQL = _keyword_amount_sql(R.CLAIM_KEYWORDS, R.CLAIM_WINDOW)
_JUDGMENT_SQL = _keyword_amount_sql((*R.JUDGMENT_KEYWORDS, R.PAYMENT_KEYWORD), R.JUDGMENT_WINDOW).replace(
    f"substring(t, strpos(t, '{R.PAYMENT_KEYWORD}'), {R.JUDGMENT_WINDOW})",
    f"substring(t, strpos(t, '{R.PAYMENT_KEYWORD}'), {R.PAYMENT_WINDOW})",
)

CLAIM_AMOUNTS_SQL = f"WITH c AS ({_MAIN_TEXT_SQL}) SELECT source_file, {_CLAIM_SQL} AS claim_amount FROM c"

JUDGMENT_AMOUNTS_SQL = f"WITH c AS ({_MAIN_TEXT_SQL}) SELECT source_file, {_JUDGMENT_SQL} AS judgment_amount FROM c"

SUPPORT_RATES_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL}), a AS (SELECT source_file, {_CLAIM_SQL} AS claim_amount, {_JUDGMENT_SQL} AS judgment_amount FROM c)
SELECT source_file, claim_amount, judgment_amount,
  CASE WHEN claim_amount > 0 AND judgment_amount IS NOT NULL
       THEN CAST(printf('%.2f', judgment_amount / claim_amount) AS DOUBLE) END AS support_rate
FROM a
"""

_DATE_RE = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]*(\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2})"
TRIAL_DAYS_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL}), d AS (
  SELECT source_file,
    TRY_STRPTIME(nullif(regexp_extract(t, '立案日期[：:]{_DATE_RE}', 1), ''), '%Y-%m-%d') AS filed,
    TRY_STRPTIME(nullif(regexp_extract(t, '(?:裁判日期|判决日期)[：:]{_DATE_RE}', 1), ''), '%Y-%m-%d') AS decided
  FROM c)
SELECT source_file, CAST(datediff('day', filed, decided) AS INTEGER) AS trial_days FROM d
"""

PLAINTIFF_COUNSEL_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL})
SELECT source_file, CASE
  WHEN regexp_matches(t, '原告.*律师') THEN '律师'
  WHEN contains(t, '公民代理') AND contains(t, '原告') THEN '公民代理'
  WHEN regexp_matches(t, '原告.*未到庭') OR contains(t, '无诉讼代理人') THEN '无'
  ELSE '无法判断' END AS plaintiff_counsel
FROM c
"""

_OUTCOME_CASE_SQL = """CASE
  WHEN contains(t, '驳回原告') AND contains(t, '全部诉讼请求') THEN '败诉'
  WHEN strpos(t, '驳回诉讼请求') > 0 AND contains(substring(t, greatest(1, strpos(t, '驳回诉讼请求') - 20),
       strpos(t, '驳回诉讼请求') + 40 - greatest(1, strpos(t, '驳回诉讼请求') - 20)), '全部') THEN '败诉'
  WHEN contains(t, '全部支持') OR contains(t, '全额支持') THEN '原告胜诉'
  WHEN contains(t, '部分支持') OR contains(t, '部分予以支持') OR contains(t, '部分诉请') THEN '部分胜诉'
  WHEN contains(t, '驳回') AND contains(t, '诉讼请求') THEN '败诉'
  ELSE '无法判断' END"""
_ABSENT_CASE_SQL = """CASE
  WHEN regexp_matches(t, '被告[^。;；]{0,50}(缺席|未到庭)') OR contains(t, '缺席判决') THEN '是'
  WHEN regexp_matches(t, '被告[^。;；]{0,50}到庭') OR contains(t, '未缺席') THEN '否'
  ELSE '无法判断' END"""
_COUNSEL_CASE_SQL = """CASE
  WHEN regexp_matches(t, '原告.*律师') THEN '律师'
  WHEN contains(t, '公民代理') AND contains(t, '原告') THEN '公民代理'
  WHEN regexp_matches(t, '原告.*未到庭') OR contains(t, '无诉讼代理人') THEN '无'
  ELSE '无法判断' END"""
_PROVINCE_OF_COURT_SQL = "CASE " + " ".join(f"WHEN contains(court, '{p}') THEN '{p}'" for p in R.PROVINCES) + " END"
_CORPUS_CASES_SQL = f"""
SELECT *, {_PROVINCE_OF_COURT_SQL} AS province FROM (
  SELECT *, CASE WHEN contains(split_part(t, chr(10), 1), '法院') THEN split_part(t, chr(10), 1) END AS court
  FROM ({_MAIN_TEXT_SQL}))
"""

ABSENCE_OUTCOME_MATRIX_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL})
SELECT {_ABSENT_CASE_SQL} AS defendant_absent, {_OUTCOME_CASE_SQL} AS outcome, CAST(count(*) AS BIGINT) AS n
FROM c GROUP BY 1, 2
"""

COUNSEL_OUTCOME_MATRIX_SQL = f"""
WITH c AS ({_MAIN_TEXT_SQL})
SELECT {_COUNSEL_CASE_SQL} AS plaintiff_counsel, {_OUTCOME_CASE_SQL} AS outcome, CAST(count(*) AS BIGINT) AS n
FROM c GROUP BY 1, 2
"""

PUBLIC_NOTICE_RATE_BY_PROVINCE_SQL = f"""
WITH c AS ({_CORPUS_CASES_SQL})
SELECT province, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE contains(t, '公告送达')) AS BIGINT) AS n_notice,
       count(*) FILTER (WHERE contains(t, '公告送达')) / count(*) AS notice_rate
FROM c WHERE province IS NOT NULL GROUP BY 1
"""

TRIAL_DAYS_BY_PROVINCE_SQL = f"""
WITH c AS ({_CORPUS_CASES_SQL}), d AS (
  SELECT province,
    datediff('day',
      TRY_STRPTIME(nullif(regexp_extract(t, '立案日期[：:]{_DATE_RE}', 1), ''), '%Y-%m-%d'),
      TRY_STRPTIME(nullif(regexp_extract(t, '(?:裁判日期|判决日期)[：:]{_DATE_RE}', 1), ''), '%Y-%m-%d')) AS days
  FROM c)
SELECT province, CAST(count(*) AS BIGINT) AS n, avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days,
       CAST(count(*) FILTER (WHERE days < 0) AS BIGINT) AS n_negative
FROM d WHERE province IS NOT NULL AND days IS NOT NULL GROUP BY 1
"""

ESIGN_VALIDITY_BY_YEAR_SQL = f"""
WITH v AS ({ESIGN_VALIDITY_SQL}), c AS (SELECT source_file, judgment_date, coalesce(text, '') AS text FROM corpus)
SELECT CAST(year(c.judgment_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE contains(c.text, '腾讯电子签')) AS BIGINT) AS n_mention,
       CAST(count(*) FILTER (WHERE v.esign_validity = '是') AS BIGINT) AS n_valid,
       CASE WHEN count(*) FILTER (WHERE contains(c.text, '腾讯电子签')) > 0
            THEN count(*) FILTER (WHERE v.esign_validity = '是') / count(*) FILTER (WHERE contains(c.text, '腾讯电子签'))
       END AS valid_share
FROM c JOIN v USING (source_file) WHERE c.judgment_date IS NOT NULL GROUP BY 1
"""

SUPPORT_RATE_OUTLIERS_SQL = f"""
WITH r AS ({SUPPORT_RATES_SQL}), s AS ({CLAIM_SNIPPETS_SQL})
SELECT r.source_file, r.claim_amount, r.judgment_amount, r.support_rate, s.claim_snippet
FROM r JOIN s USING (source_file) WHERE r.support_rate > 2
"""
