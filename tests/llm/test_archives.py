"""Archives read back as written, whole and record by record."""

from __future__ import annotations

import os

import pytest
import zstandard

from caselens.llm import archives

DATE = "2024-05-01T12:00:00Z"
# Pages made up for the test.
ROWS = [
    (5, "http://h.example/a b\r\nX: 1", "<p>Größe\r\n\r\nWARC/1.1\r\n</p>", "z"), (3, "http://h.example/%20é", "<p>twice</p>", "z"),
    (9, None, "<p>twice</p>", "z"), (1, "", None, "z"), (2, "http://h.example/", "", "z"), (None, "http://h.example/n", "<p>twice</p>", "z"),
    (3, "http://h.example/again", "<p>twice</p>", "z"), (7, "u", "long " * 300_000, "z"),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(ROWS, "page_id long, url string, html string, payload string").repartition(2)


def test_round_trip(spark, pages, tmp_out):
    index = archives.write_archives(pages, tmp_out, DATE)
    found = archives.read_archives(index, tmp_out).collect()
    first = {"<p>twice</p>": 3, "": 1}
    want = []
    for i, url, html, _ in ROWS:
        payload = (html or "").encode()
        again = None if first.get(html or "", i) == i else str(first[html or ""])
        want.append((None if i is None else str(i), url, "revisit" if again else "response", again, len(payload), archives.payload_digest(payload), None if again else payload))
    assert sorted((tuple(r) for r in found), key=repr) == sorted(((*x[:6], None if x[6] is None else bytearray(x[6])) for x in want), key=repr)
    assert archives.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_single_records_and_plain_decoders(spark, pages, tmp_out):
    index = archives.write_archives(pages, tmp_out, DATE, least_bytes=1, bundle_bytes=100)
    assert index.select("bundle").distinct().count() > 1
    two = archives.read_records(index.filter("id in (5, 9)"), tmp_out).collect()
    assert {r.id: (r.record_type, r.refers_to) for r in two} == {"5": ("response", None), "9": ("revisit", "3")}
    assert {r.id: r.record_type for r in archives.read_archives(index, tmp_out).filter("payload_bytes = 0").collect()} == {"1": "response", "2": "response"}
    records = 0
    for name in {r.bundle for r in index.collect()}:
        with open(os.path.join(tmp_out, name), "rb") as file:
            records += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().count(b"WARC-Record-ID: ")
    assert records == len(ROWS)


def test_damage_is_noticed_and_no_pages_make_no_bundle(spark, pages, tmp_out):
    record = archives.Record("a/b", "u", "response", None, 4, archives.payload_digest(b"text"), b"text")
    data = archives.to_warc(record, DATE)
    assert archives.from_warc(data) == (record, len(data))
    with pytest.raises(ValueError):
        archives.from_warc(data.replace(b"text\r\n\r\n", b"tent\r\n\r\n"))
    assert archives.read_archives(archives.write_archives(pages.limit(0), tmp_out, DATE), tmp_out).count() == 0
