"""Main text of web pages by comparing pages of the same host.

Pages are sorted by host and URL path, so the pages around one have the
nearest paths.  Its lines are aligned with those of each by their longest
common subsequence, and lines that most of them share go, inside an article as
well: menus, notices and other furniture repeat from page to page.

Copies of an article share its lines too, so they are told apart first and have
no say.  A copy leaves much less of the page unshared than other pages do, or
what it leaves is the same text with a few words changed.

Furniture that differs on every page, such as adverts and reader comments,
can't be found by comparison.  It is recognised by its element or class, and on
a page with an article all lines outside go.  Some sites put the whole page in a
form; one that holds the article, or most of a page without one, stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.words import pieces

# Elements without text of the article.
DROPPED = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "dialog", "menu"}
# Elements that end a block of text.
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "main", "ol", "p", "pre", "section", "table", "tr", "ul"}
VOID = {"hr"}
ARTICLE = {"article", "main"}
# A class, id or role of furniture, alone or with a word that says where or what for.
FURNITURE = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|side|sub|primary|secondary|user|reader|cookie|email|js|wp)[_-])*"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|block|box|buttons?|container|form|inner|items?|links?|list|thread|wrap|wrapper|notice|banner|\d+))*", re.I)

# Pages looked at on each side of a page, and how many of them are asked.
AROUND, ASKED = 4, 6
# Fewer distinct words than this don't show that a text is an edited copy.
TELLING_WORDS = 20


class Line(NamedTuple):
    text: str
    inside: bool
    """In an article."""
    form: bool = False
    """In a form, with the article if it has one."""


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        # Element, whether its text is dropped, and whether it is in an article and in a form around that.
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, *self.open[-1][2:]))
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag not in BLOCKS and tag not in DROPPED:
            return
        self.end_line()
        if tag in VOID:
            return
        if tag == self.open[-1][0] and tag in ("p", "li", "tr", "dt", "dd"):
            self.open.pop()
        _, dropped, inside, form = self.open[-1]
        if tag not in ARTICLE and tag != "body":
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split()
            # The header of an article is its title.
            spared = tag == ("header" if inside else "form")
            form = form or spared and not inside
            dropped = dropped or tag in DROPPED and not spared or any(k == "hidden" for k, _ in attrs) or any(FURNITURE.fullmatch(x) for x in names)
        self.open.append((tag, dropped, inside or tag in ARTICLE, form))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash does not close an HTML element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS and tag not in DROPPED:
            return
        self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


def page_lines(html: str | None) -> list[Line]:
    """The blocks of text of a page, without those that the markup excludes."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = reader.lines
    size = sum(len(x.text) if x.form else -len(x.text) for x in lines)
    if size > 0 and not any(x.inside for x in lines):
        return lines
    return [x for x in lines if x.inside or not x.form]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    where: dict[str, list[int]] = {}
    for j, x in enumerate(b):
        where.setdefault(x, []).append(j)
    ends: list[int] = []  # least end in b of a common subsequence of each length
    last: list[tuple] = []  # its last pair, with the one before
    for i, x in enumerate(a):
        for j in reversed(where.get(x, ())):
            k = bisect_left(ends, j)
            entry = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(entry)
            elif j < ends[k]:
                ends[k], last[k] = j, entry
    found, entry = set(), last[-1] if last else None
    while entry:
        found.add(entry[0])
        entry = entry[1]
    return found


def _edited(a: set[str], b: set[str]) -> bool:
    """Whether two sets of words are those of one text with a few changes."""
    return len(a) >= TELLING_WORDS and 10 * len(a & b) >= 8 * len(a | b)


def repeated_lines(lines: list[str], near: list[list[str]]) -> set[int]:
    """Places of the lines that most pages of ``near``, the nearest first,
    share with a page, apart from copies of its article."""
    found = []
    for other in near:
        shared = set() if set(lines).isdisjoint(other) else shared_lines(lines, other)
        found.append((shared, sum(len(x) for i, x in enumerate(lines) if i not in shared), other))
    most = max((left for _, left, _ in found), default=0)
    asked = []
    for shared, left, other in found:
        if not left or 2 * left < most:
            continue
        if shared:
            both = {lines[i] for i in shared}
            ours, theirs = ({w for x in side if x not in both for w in x.split()} for side in (lines, other))
            if not theirs or _edited(ours, theirs):
                continue
        asked.append(shared)
    asked = asked[:ASKED]
    return {i for i, n in Counter(i for shared in asked for i in shared).items() if 2 * n > len(asked)}


def main_text(lines: list[Line], near: list[list[Line]]) -> str:
    """A page's text, given the lines of near pages, the nearest first."""
    repeated = repeated_lines([x.text for x in lines], [[x.text for x in other] for other in near if other])
    inside = [i for i, x in enumerate(lines) if x.inside] or range(len(lines))
    # Where all of it repeats, nothing tells text from furniture.
    kept = [i for i in inside if i not in repeated] or inside
    return "\n\n".join(lines[i].text for i in kept)


class _Page(NamedTuple):
    id: pa.Scalar
    url: str | None
    host: str | None
    path: str | None
    lines: list[Line]


def _nearness(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages arrive by host and path; each waits for those after it."""
    before: deque[_Page] = deque(maxlen=AROUND)
    waiting: deque[_Page] = deque()
    done: list[tuple[_Page, str]] = []

    def finish() -> None:
        page = waiting.popleft()
        near = sorted([*reversed(before), *waiting], key=lambda x: -_nearness(x.path, page.path)) if page.host else []
        done.append((page, main_text(page.lines, [x.lines for x in near])))
        before.append(page)

    def rows() -> pa.RecordBatch:
        out = pa.record_batch({"id": pa.array([x.id.as_py() for x, _ in done], done[0][0].id.type),
                               "url": pa.array([x.url for x, _ in done], pa.string()), "text": pa.array([text for _, text in done], pa.string())})
        done.clear()
        return out

    for part in pieces(batches, "html"):
        for *row, html in zip(part.column("id"), *(part.column(c).to_pylist() for c in ("url", "host", "path", "html"))):
            page = _Page(*row, page_lines(html))
            if waiting and (not page.host or waiting[-1].host != page.host):
                while waiting:
                    finish()
                before.clear()
            waiting.append(page)
            if len(waiting) > AROUND:
                finish()
        if done:
            yield rows()
    while waiting:
        finish()
    if done:
        yield rows()


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` for each row of ``pages``: blocks
    joined by an empty line, white space inside a block by one space.

    A null or empty page has an empty text.  A page without a neighbour of its
    host, and one without a URL, is judged by its markup alone."""
    url = F.col(url_col)
    rows = pages.select(
        F.col(id_col).alias("id"), url.alias("url"), F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1).alias("path"), F.col(html_col).alias("html"))
    ordered = rows.repartitionByRange("host", "path", F.xxhash64("id")).sortWithinPartitions("host", "path", "id")
    kind = pages.schema[id_col].dataType.simpleString()
    return ordered.mapInArrow(_extracted, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
