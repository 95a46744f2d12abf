"""Link resolution and page file names as Column expressions.

Links are resolved against the search page by the generic URI rules of
RFC 3986 (section 5.2): dot segments are removed with an ``aggregate`` over
the path's segments, and query strings are carried over verbatim.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselens.functions.text import strip

SEARCH_PAGE = "https://judgments.example.org/website/list/index.html"
SITE_ORIGIN = "https://judgments.example.org"

# Characters that cannot appear in a file name; each becomes "_".
FILE_NAME_UNSAFE = '[\\\\/:*?"<>|\n\r\t]'
FILE_NAME_MAX = 180


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 remove_dot_segments for an absolute path ("/a/b/../c" -> "/a/c")."""
    segs = F.split(path, "/", -1)
    tail = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))

    def step(acc, s):
        return (
            F.when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, F.lit(1), F.size(acc) - 1)).otherwise(acc))
            .when(s == ".", acc)
            .otherwise(F.concat(acc, F.array(s)))
        )

    kept = F.aggregate(tail, F.array(F.lit("")), step)
    last = F.element_at(segs, -1)
    kept = F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    return F.array_join(kept, "/")


def resolve_url(link: Column, base: str = SEARCH_PAGE) -> Column:
    """Absolute URL of a link: a stripped link starting with ``http`` is kept;
    anything else is resolved as a relative reference against ``base``.
    NULL when the stripped link is empty."""
    b = urlsplit(base)
    origin = f"{b.scheme}://{b.netloc}"
    base_path = b.path or "/"
    base_dir = base_path[: base_path.rfind("/") + 1]
    base_query = f"?{b.query}" if b.query else ""

    s = strip(link)
    path = F.regexp_extract(s, r"^([^?#]*)", 1)
    rest = s.substr(F.length(path) + 1, F.length(s))
    has_scheme = s.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
    network = s.startswith("//")
    host = F.regexp_extract(path, "^//[^/]*", 0)
    below = path.substr(F.length(host) + 1, F.length(path))
    resolved = (
        F.when(has_scheme, s)
        .when(network, F.concat(F.lit(f"{b.scheme}:"), host, F.when(below == "", below).otherwise(remove_dot_segments(below)), rest))
        .when(path == "", F.concat(F.lit(origin + base_path), F.when(rest.startswith("?"), rest)
                                   .otherwise(F.concat(F.lit(base_query), rest))))
        .when(path.startswith("/"), F.concat(F.lit(origin), remove_dot_segments(path), rest))
        .otherwise(F.concat(F.lit(origin), remove_dot_segments(F.concat(F.lit(base_dir), path)), rest))
    )
    return F.when(s == "", F.lit(None)).when(s.startswith("http"), s).otherwise(resolved)


def query_value(url: Column, name: str) -> Column:
    """First non-empty value of query parameter ``name``, decoded as form data
    (``+`` is a space, ``%XX`` is UTF-8)."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    pairs = F.split(query, "&", -1)

    def decode(c):
        return F.coalesce(F.try_url_decode(c), F.regexp_replace(c, r"\+", " "))

    matching = F.filter(
        pairs,
        lambda p: p.contains("=")
        & (decode(F.substring_index(p, "=", 1)) == name)
        & (F.length(p) > F.length(F.substring_index(p, "=", 1)) + 1),
    )
    first = F.get(matching, 0)
    raw = first.substr(F.instr(first, "=") + 1, F.length(first))
    return F.when(first.isNotNull(), decode(raw))


def case_file_name(case_no: Column) -> Column:
    """The file name of a judgment page by its docket number: stripped, unsafe
    characters replaced by ``_``, cut to 180 characters, plus ``.html``."""
    return F.concat(F.regexp_replace(strip(case_no), FILE_NAME_UNSAFE, "_").substr(1, FILE_NAME_MAX), F.lit(".html"))


def file_key(case_no: Column, url: Column, ordinal: Column) -> Column:
    """The file name a listing entry's page is stored under; the first rule
    that applies:

    1. that of its docket number (``case_file_name``);
    2. ``doc_`` + 24 hex digits of SHA-256 of "ordinal:docId" + ``.html``;
    3. ``item_`` + the ordinal (at least four digits) + ``_`` + 24 hex digits
       of SHA-256 of the URL + ``.html``.

    Rules 2 and 3 depend on list position: reordering a listing renames pages.
    """
    cn = strip(case_no)
    doc_id = query_value(url, "docId")
    by_case = case_file_name(case_no)
    by_doc = F.concat(
        F.lit("doc_"),
        F.sha2(F.concat(ordinal.cast("string"), F.lit(":"), doc_id), 256).substr(1, 24),
        F.lit(".html"),
    )
    by_url = F.concat(
        F.lit("item_"),
        F.format_string("%04d", ordinal),
        F.lit("_"),
        F.sha2(url, 256).substr(1, 24),
        F.lit(".html"),
    )
    return F.when(F.coalesce(cn, F.lit("")) != "", by_case).when(doc_id.isNotNull(), by_doc).otherwise(by_url)
