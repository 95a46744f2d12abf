"""Web archives as seekable Zstandard bundles.

Pages become WARC records, and records are packed in bundles:

1. Each task writes its records to bundles of its own.  Records are gathered
   into frames of about ``FRAME`` bytes, and each frame is compressed by
   itself, so it can be read without those before it.
2. A bundle ends with a seek table in a skippable frame: the compressed and
   the plain size of every frame.  Any Zstandard decoder reads the whole file
   as plain WARC and passes over the table.
3. The index maps each record's id to its bundle, frame and place in the
   frame.  It is a Spark table, written as such, so it names only bundles of
   tasks that ended well; other files are left over from failed attempts.

A page whose payload another one has too is stored as a revisit of it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.session import stored

# Plain bytes of a frame, compressed bytes after which a new bundle begins, and
# plain bytes that a task reads.
FRAME, BUNDLE, TASK = 1 << 20, 1 << 30, 32 << 20
TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "id string, bundle string, frame_start long, frame_size long, start long, size long"
RECORD = "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


class Record(NamedTuple):
    """``refers_to`` is the id of the record with the same payload, and then
    ``payload`` is null; an id or url may be null too."""

    id: str | None
    url: str | None
    record_type: str
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _named(key: str | None) -> str:
    """A record id; without a key, one that no other record has."""
    return f"<urn:page:{quote(key, safe='')}>" if key is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _key(record_id: str) -> str | None:
    name = record_id.strip("<>")
    return unquote(name.removeprefix("urn:page:")) if name.startswith("urn:page:") else None


def to_warc(record: Record, date: str) -> bytes:
    """One record as WARC 1.1, its payload behind an HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n".encode()
    block = http + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type, "WARC-Record-ID": _named(record.id), "WARC-Date": date,
        # Only what could end the line or look like an escape is escaped.
        "WARC-Target-URI": None if record.url is None else re.sub(r"[%\s\x00-\x1f\x7f-\xa0]", lambda c: quote(c[0]), record.url),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}", "WARC-Profile": SAME_PAYLOAD if record.record_type == "revisit" else None,
        "WARC-Refers-To": None if record.record_type != "revisit" else _named(record.refers_to),
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def from_warc(data: bytes, start: int = 0) -> tuple[Record, int]:
    """The record that begins at ``start``, and where the next one begins."""
    body = data.index(b"\r\n\r\n", start) + 4
    fields = _fields(data[start : body - 4])
    end = body + int(fields["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    http = _fields(data[body : payload - 4])
    url, revisit = fields.get("WARC-Target-URI"), fields["WARC-Type"] == "revisit"
    record = Record(_key(fields["WARC-Record-ID"]), None if url is None else unquote(url), fields["WARC-Type"], _key(fields["WARC-Refers-To"]) if revisit else None,
                    int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None if revisit else data[payload:end])
    if record.payload is not None and payload_digest(record.payload) != record.payload_digest:
        raise ValueError(f"the payload of record {record.id} differs from its digest")
    return record, end + 4


class BundleWriter:
    """Packs records in frames and writes the seek table at the end."""

    def __init__(self, out, level: int = 3):
        self.out, self.at = out, 0
        self.pack = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[tuple[str | None, bytes]] = []
        self.size = 0

    def add(self, key: str | None, record: bytes) -> list[tuple]:
        """Take a record; returns the places of those written by that."""
        self.waiting.append((key, record))
        self.size += len(record)
        return self.flush() if self.size >= FRAME else []

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        frame = self.pack.compress(b"".join(x for _, x in self.waiting))
        self.out.write(frame)
        self.frames.append((len(frame), self.size))
        places, start = [], 0
        for key, record in self.waiting:
            places.append((key, self.at, len(frame), start, len(record)))
            start += len(record)
        self.at += len(frame)
        self.waiting, self.size = [], 0
        return places

    def close(self) -> list[tuple]:
        places = self.flush()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + FOOTER.pack(len(self.frames), 0, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.out.close()
        return places


def frame_places(file) -> list[tuple[int, int]]:
    """Start and size of every frame, from the seek table of an open bundle."""
    end = file.size()
    file.seek(end - FOOTER.size)
    count, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != FOOTER_MAGIC:
        raise ValueError("no seek table at the end of the file")
    file.seek(end - FOOTER.size - 8 * count)
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((at, packed))
        at += packed
    return places


def _open(path: str):
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if re.match(r"[a-z0-9+.-]+:/", path, re.I) else (fs.LocalFileSystem(), path)


def _written(folder: str, date: str, bundle_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        writer, name = None, ""

        def rows(places: list[tuple]) -> Iterator[pa.RecordBatch]:
            if places:
                key, at, size, start, length = zip(*places)
                columns = [pa.array(key, pa.string()), pa.array([name] * len(key)), *(pa.array(x, pa.int64()) for x in (at, size, start, length))]
                yield pa.record_batch(columns, ["id", "bundle", "frame_start", "frame_size", "start", "size"])

        for batch in batches:
            for key, url, html, first in zip(*(batch.column(c) for c in ("id", "url", "html", "first"))):
                key, first, payload = key.as_py(), first.as_py(), (html.as_py() or "").encode()
                again = first is not None
                record = Record(key, url.as_py(), "revisit" if again else "response", first, len(payload), payload_digest(payload), None if again else payload)
                if writer is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(system.open_output_stream(f"{root}/{name}", compression=None))
                yield from rows(writer.add(key, to_warc(record, date)))
                if writer.at >= bundle_bytes:
                    yield from rows(writer.close())
                    writer = None
        if writer is not None:
            yield from rows(writer.close())

    return run


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, bundle_bytes: int = BUNDLE) -> DataFrame:
    """Write one WARC record for each row of ``pages`` to bundles in
    ``folder``, and return their index: ``id`` (as text), ``bundle`` (a file
    name), ``frame_start`` and ``frame_size`` (in the file), ``start`` and
    ``size`` (in the plain frame).

    ``folder`` is a path or URI that all executors can write to; ``date``
    (like 2024-05-01T12:00:00Z) goes into the records.  The payload is the
    page in UTF-8, empty for a null.  Of equal payloads of at least
    ``least_bytes`` bytes, the page with the smallest id is the response and
    the others revisit it; rows that repeat that id are responses too.  A null
    id comes last and is read back as null.  Other columns are ignored; an
    empty table writes no bundle."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    body = F.coalesce("html", F.lit("")).cast("binary")
    rows = rows.withColumns({"payload": F.sha2(body, 256), "bytes": F.octet_length(body)})
    repeated = rows.filter(F.col("bytes") >= least_bytes).groupBy("payload").agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1 and first is not null")
    revisits = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    found = rows.join(repeated, "payload", "left").select(F.col("id").cast("string"), "url", "html", revisits.cast("string").alias("first"))
    return stored(found.mapInArrow(_written(folder, date, bundle_bytes), INDEX), "archive-index")


def _read(folder: str):
    """Records of the frames in each row, all or those in ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        kinds = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in RECORD.split(", "))])
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{root}/{row['bundle']}") as file:
                    file.seek(row["frame_start"])
                    data = zstandard.ZstdDecompressor().decompress(file.read(row["frame_size"]))
                if row["starts"] is None:
                    found, at = [], 0
                    while at < len(data):
                        record, at = from_warc(data, at)
                        found.append(record)
                else:
                    found = [from_warc(data, at)[0] for at in row["starts"]]
                yield pa.record_batch([pa.array(x, kind.type) for x, kind in zip(zip(*found), kinds)], schema=kinds)

    return run


def _frames(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with system.open_input_file(f"{root}/{name}") as file:
                    at, size = zip(*frame_places(file))
                yield pa.record_batch({"bundle": pa.array([name] * len(at)), "frame_start": pa.array(at, pa.int64()), "frame_size": pa.array(size, pa.int64())})

    return run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that ``index`` names: ``id``, ``url``,
    ``record_type`` (response or revisit), ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for a revisit).  Frames are found
    in the bundles' own seek tables and dealt to all tasks, so a large bundle
    is read by many of them.  A payload that differs from its digest fails."""
    frames = index.select("bundle").distinct().mapInArrow(_frames(folder), "bundle string, frame_start long, frame_size long")
    tasks = (index.agg(F.sum("size")).first()[0] or 0) // TASK + 1
    spread = frames.repartition(tasks, F.xxhash64("bundle", "frame_start")).withColumn("starts", F.lit(None).cast("array<long>"))
    return spread.mapInArrow(_read(folder), RECORD)


def read_records(wanted: DataFrame, folder: str) -> DataFrame:
    """The records whose index rows are given, with the columns of
    ``read_archives``; only the frames that hold them are read."""
    frames = wanted.groupBy("bundle", "frame_start", "frame_size").agg(F.collect_list("start").alias("starts"))
    return frames.mapInArrow(_read(folder), RECORD)
