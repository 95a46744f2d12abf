"""Arrow UDFs over the HTML tree helper.

Pages are the one input Spark's built-in functions cannot read (its XPath
functions reject ordinary HTML), so each UDF parses a batch of pages in a
Python worker and returns typed columns.  The helper modules are pickled by
value with the UDFs, so executors need no separate install.  The UDFs are
marked non-deterministic so that Catalyst evaluates each one once per row
instead of re-running it for every field a query reads.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions import browser as _browser
from caselens.functions import html as _html

cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(_browser)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pages parsed at a time.
SLICE = 256
PAGE_FIELDS = ("text", "case_no", "cause", "court", "title")
PAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (*PAGE_FIELDS, "parse_error")])
WHOLE_PAGE_SCHEMA = T.StructType([*PAGE_SCHEMA, T.StructField("page_text", T.StringType())])
LINK_SCHEMA = T.ArrayType(
    T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("link_text", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ])
)


def _each(read, pages: pa.Array, kind: pa.DataType, failed) -> pa.Array:
    """``read`` applied to every page; one that can't be parsed gives
    ``failed``.  A worker holds the Python objects of
    ``SLICE`` pages, however large the batch is."""

    def one(page):
        try:
            return read(page)
        except Exception:  # a bad page must not fail the job
            return failed

    slices = range(0, len(pages), SLICE)
    return pa.concat_arrays([pa.array([], kind), *(pa.array([one(x) for x in pages[at:at + SLICE].to_pylist()], kind) for at in slices)])


def _parsed(pages: pd.Series, whole: bool) -> pd.DataFrame:
    rows = []
    for page in pages:
        try:
            row = _html.page_fields(page, whole) | {"parse_error": None}
        except Exception as exc:  # a bad page must not fail the job
            row = {"parse_error": f"{type(exc).__name__}: {exc}"}
        rows.append(row)
    names = (WHOLE_PAGE_SCHEMA if whole else PAGE_SCHEMA).names
    return pd.DataFrame([[row.get(c) for c in names] for row in rows], columns=names, dtype=object)


def _parse_batch(pages: pd.Series) -> pd.DataFrame:
    return _parsed(pages, whole=False)


def _in_slices(pages: pa.Array, whole: bool) -> pa.Array:
    names = (WHOLE_PAGE_SCHEMA if whole else PAGE_SCHEMA).names
    parts = [pa.array([], pa.struct([(c, pa.string()) for c in names]))]
    for at in range(0, len(pages), SLICE):
        rows = _parsed(pd.Series(pages[at:at + SLICE].to_pylist(), dtype=object), whole)
        parts.append(pa.StructArray.from_arrays([pa.array(rows[c].tolist(), pa.string()) for c in names], names))
    return pa.concat_arrays(parts)


def _parse_pages(pages: pa.Array) -> pa.Array:
    return _in_slices(pages, whole=False)


def _parse_whole_pages(pages: pa.Array) -> pa.Array:
    return _in_slices(pages, whole=True)


def _has_content_batch(pages: pa.Array) -> pa.Array:
    return _each(_browser.has_content, pages, pa.bool_(), False)


def _links_batch(pages: pa.Array) -> pa.Array:
    link = pa.struct([("href", pa.string()), ("link_text", pa.string()), ("cells", pa.list_(pa.string()))])
    return _each(_browser.case_links, pages, pa.list_(link), [])


parse_page = F.arrow_udf(_parse_pages, PAGE_SCHEMA).asNondeterministic()
parse_whole_page = F.arrow_udf(_parse_whole_pages, WHOLE_PAGE_SCHEMA).asNondeterministic()
page_has_content = F.arrow_udf(_has_content_batch, T.BooleanType()).asNondeterministic()
result_page_links = F.arrow_udf(_links_batch, LINK_SCHEMA).asNondeterministic()


def _streamed(udf):
    """``udf`` with its rows sent back in slices.  Those of ``SLICE`` pages leave
    the worker before the next pages are parsed, so it never holds the texts of a
    whole batch."""
    read = udf.func

    def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for at in range(0, len(pages), SLICE):
                yield read(pages[at:at + SLICE])

    return F.arrow_udf(slices, udf.returnType).asNondeterministic()


stream_page = _streamed(parse_page)
stream_whole_page = _streamed(parse_whole_page)
