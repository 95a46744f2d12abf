"""Text helpers shared by the rule expressions.

Java regular expressions differ from Python's in ways that change answers:
``\\d`` and ``\\s`` are ASCII-only unless ``(?U)`` is set, and ``.`` also stops
at CR and other line separators unless ``(?d)`` is set.  The patterns here set
those flags explicitly so that they mean what the rule texts say.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# A docket number such as （2025）浙00民初1号: a bracketed four-digit year and at
# most forty more characters, no full stop or line break, up to the first 号.
DOCKET_PATTERN = r"(?U)[（(]\d{4}[）)][^。\n]{0,40}?号"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space at both ends (NULL stays NULL)."""
    return F.regexp_replace(col_of(c), STRIP_PATTERN, "")


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def main_text(c) -> Column:
    """A judgment's main text: CR LF and lone CR become LF, NULL becomes ''."""
    return F.regexp_replace(F.coalesce(col_of(c), F.lit("")), "\r\n?", "\n")


def window_at(text: Column, keyword: str, size: int) -> Column:
    """``size`` characters from the first occurrence of ``keyword``, else NULL."""
    pos = F.instr(text, keyword)
    return F.when(pos > 0, text.substr(pos, F.lit(size)))


def window_around(text: Column, keyword: str, before: int, after: int) -> Column:
    """Characters ``[max(0, i-before), i+after)`` around the first ``keyword``.

    ``i`` is the 0-based position of the keyword; NULL when it is absent.
    Spark's ``substring`` is 1-based and counts a negative start from the end,
    so the start is clamped to 1.
    """
    pos = F.instr(text, keyword)
    start = F.greatest(F.lit(1), pos - before)
    return F.when(pos > 0, text.substr(start, pos + after - start))


def first_docket(text: Column) -> Column:
    """The first docket number in ``text``, or NULL."""
    return blank_to_null(F.regexp_extract(text, DOCKET_PATTERN, 0))


def has_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def wall_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock, for ordering and
    subtracting stored times.  Collection times are stored without a time
    zone; going through the session zone would shift differences across a
    daylight-saving change."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_of(c).cast("timestamp_ntz"))
