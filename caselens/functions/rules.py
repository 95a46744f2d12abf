"""Keyword and pattern rules that read case facts out of a judgment's text.

Every rule is a Spark Column expression over the main text, so a whole table
of judgments is labelled in one projection with no Python in the loop.
Keywords and window sizes are parameters whose defaults are the rules the
case table is defined by.  Several quirks are intentional and kept (see the
docstrings): the rules are heuristics that a reviewer checks against the
evidence snippet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselens.functions.text import has_any, window_around, window_at

# Claim keywords, tried in order, each with a window from its first occurrence.
CLAIM_KEYWORDS = ("诉讼请求", "诉请", "要求被告", "请求判令", "请求法院")
CLAIM_WINDOW = 1200

# Ruling keywords, tried in order.  The fourth is the literal text
# "支持.*诉讼请求", not a pattern, so it practically never occurs.
JUDGMENT_KEYWORDS = ("判决如下", "判令", "支持原告", "支持.*诉讼请求", "驳回原告")
JUDGMENT_WINDOW = 1200
# Last resort for the awarded amount: a shorter window after 给付 (pay).
PAYMENT_KEYWORD = "给付"
PAYMENT_WINDOW = 600

# An amount in yuan: ASCII or full-width digits with ASCII or full-width
# commas, an optional decimal part, optional white space, then 元.  Amounts in
# 万元 have no digit right before 元 and are never read (a kept quirk), and a
# prose comma joins two numbers.
AMOUNT_PATTERN = r"(?U)([0-9０-９,，]+\.?[0-9０-９]*)\s*元"
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"

# The 31 provincial-level names, in the fixed order the province rule uses.
PROVINCES = (
    "北京", "天津", "河北", "山西", "内蒙古", "辽宁", "吉林", "黑龙江", "上海", "江苏",
    "浙江", "安徽", "福建", "江西", "山东", "河南", "湖北", "湖南", "广东", "广西",
    "海南", "重庆", "四川", "贵州", "云南", "西藏", "陕西", "甘肃", "青海", "宁夏", "新疆",
)

# Outcome labels: plaintiff wins, partly wins, loses, cannot tell.
WIN, PARTIAL, LOSS, UNKNOWN = "原告胜诉", "部分胜诉", "败诉", "无法判断"
OUTCOMES = (WIN, PARTIAL, LOSS, UNKNOWN)
YES, NO = "是", "否"
LAWYER, LAY_AGENT, NO_COUNSEL = "律师", "公民代理", "无"

# The e-signature product whose validity the study looks for, and the words
# that count as discussing validity or negating it.
ESIGN_TERM = "腾讯电子签"
VALIDITY_WORDS = ("效力", "有效", "合法", "真实性", "认可", "认定")
NEGATION_WORDS = ("无效", "不予认定", "不认可", "没有效力")

FILING_DATE_PATTERN = r"(?U)立案日期[：:]\s*(\d{4}-\d{2}-\d{2})"
JUDGMENT_DATE_PATTERN = r"(?U)(?:裁判日期|判决日期)[：:]\s*(\d{4}-\d{2}-\d{2})"

SNIPPET_KEYWORD = "诉讼请求"
SNIPPET_LENGTH = 200


def first_positive_amount(window: Column) -> Column:
    """The first amount in ``window`` that reads as a number above zero."""
    values = F.transform(
        F.regexp_extract_all(window, F.lit(AMOUNT_PATTERN), 1),
        lambda s: F.translate(F.regexp_replace(s, "[,，]", ""), _FULL_WIDTH_DIGITS, "0123456789").try_cast(
            "double"
        ),
    )
    return F.get(F.filter(values, lambda v: v > 0), 0)


def _amount_by_keywords(text: Column, keywords, size: int) -> list[Column]:
    return [first_positive_amount(window_at(text, kw, size)) for kw in keywords]


def claim_amount(text: Column, keywords=CLAIM_KEYWORDS, size: int = CLAIM_WINDOW) -> Column:
    """Claimed amount: the first positive amount near the first claim keyword
    that has one.  Court fees near the keyword can be taken (kept quirk)."""
    return F.coalesce(*_amount_by_keywords(text, keywords, size))


def judgment_amount(
    text: Column,
    keywords=JUDGMENT_KEYWORDS,
    size: int = JUDGMENT_WINDOW,
    fallback: str = PAYMENT_KEYWORD,
    fallback_size: int = PAYMENT_WINDOW,
) -> Column:
    """Awarded amount: as the claim, over the ruling keywords, then 给付.

    判令 also occurs inside 请求判令, so claim and award can coincide."""
    parts = _amount_by_keywords(text, keywords, size)
    parts.append(first_positive_amount(window_at(text, fallback, fallback_size)))
    return F.coalesce(*parts)


def support_rate(claim: Column, judgment: Column) -> Column:
    """Awarded over claimed, rounded to two decimals like ``%.2f`` does.

    ``format_number`` rounds the exact binary value half-to-even, which is
    what a ``%.2f`` format gives; ``round`` and ``bround`` differ on ties.
    No upper cap: rates above 1 are kept.
    """
    ratio = judgment / claim
    text = F.regexp_replace(F.format_number(ratio, 2), ",", "")
    return F.when(claim.isNotNull() & judgment.isNotNull() & (claim > 0), text.cast("double"))


def outcome(text: Column) -> Column:
    """Plaintiff's outcome by five ordered keyword rules; almost any dismissal
    counts as a loss."""
    dismiss_window = window_around(text, "驳回诉讼请求", 20, 40)
    return (
        F.when(text.contains("驳回原告") & text.contains("全部诉讼请求"), F.lit(LOSS))
        .when(F.coalesce(dismiss_window.contains("全部"), F.lit(False)), F.lit(LOSS))
        .when(has_any(text, ("全部支持", "全额支持")), F.lit(WIN))
        .when(has_any(text, ("部分支持", "部分予以支持", "部分诉请")), F.lit(PARTIAL))
        .when(text.contains("驳回") & text.contains("诉讼请求"), F.lit(LOSS))
        .otherwise(F.lit(UNKNOWN))
    )


def province(court: Column, names=PROVINCES) -> Column:
    """The first name in list order contained in the court name.

    List order wins over position: 青海省海南藏族自治州… gives 海南."""
    return F.coalesce(*[F.when(court.contains(p), F.lit(p)) for p in names])


def _labelled_date(text: Column, pattern: str) -> Column:
    raw = F.regexp_extract(text, pattern, 1)
    folded = F.translate(raw, _FULL_WIDTH_DIGITS, "0123456789")
    return F.when(raw != "", F.try_to_date(folded, "yyyy-MM-dd"))


def judgment_date(text: Column) -> Column:
    """The date after the first judgment-date label; NULL if it is impossible."""
    return _labelled_date(text, JUDGMENT_DATE_PATTERN)


def trial_days(text: Column) -> Column:
    """Days from the labelled filing date to the labelled judgment date.

    Only the first label of each kind is read; an impossible date gives NULL
    and negative durations are kept."""
    return F.datediff(judgment_date(text), _labelled_date(text, FILING_DATE_PATTERN)).cast("int")


def defendant_absent(text: Column) -> Column:
    """是 / 否 / 无法判断 from words within fifty characters after 被告 in one
    clause.  Negation is not seen: 被告未缺席 gives 是 (kept quirk)."""
    return (
        F.when(text.rlike("被告[^。;；]{0,50}(缺席|未到庭)") | text.contains("缺席判决"), F.lit(YES))
        .when(text.rlike("被告[^。;；]{0,50}到庭") | text.contains("未缺席"), F.lit(NO))
        .otherwise(F.lit(UNKNOWN))
    )


def term_validity(
    text: Column,
    term: str = ESIGN_TERM,
    before: int = 30,
    after: int = 80,
    positive=VALIDITY_WORDS,
    negative=NEGATION_WORDS,
) -> Column:
    """是 when validity words and no negation surround the first mention of
    ``term``; 否 otherwise.  合同不合法 still gives 是 (kept quirk)."""
    window = window_around(text, term, before, after)
    hit = has_any(window, positive) & ~has_any(window, negative)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(YES)).otherwise(F.lit(NO))


def plaintiff_counsel(text: Column) -> Column:
    """律师 / 公民代理 / 无 / 无法判断 by three ordered rules on single lines.

    The defendant's absence reads as "no counsel" (kept quirk)."""
    return (
        F.when(text.rlike("(?d)原告.*律师"), F.lit(LAWYER))
        .when(text.contains("公民代理") & text.contains("原告"), F.lit(LAY_AGENT))
        .when(text.rlike("(?d)原告.*未到庭") | text.contains("无诉讼代理人"), F.lit(NO_COUNSEL))
        .otherwise(F.lit(UNKNOWN))
    )


def public_notice(text: Column) -> Column:
    """是 when the text mentions service by public notice (公告送达); negation is
    not detected."""
    return F.when(text.contains("公告送达"), F.lit(YES)).otherwise(F.lit(NO))


def claim_snippet(text: Column, keyword: str = SNIPPET_KEYWORD, length: int = SNIPPET_LENGTH) -> Column:
    """Evidence for the claim amount: ``length`` characters from the keyword,
    plus … when more text follows; NULL without the keyword."""
    pos = F.instr(text, keyword)
    rest_len = F.length(text) - pos + 1
    head = text.substr(pos, F.lit(length))
    return F.when(pos > 0, F.when(rest_len > length, F.concat(head, F.lit("…"))).otherwise(text.substr(pos, rest_len)))
