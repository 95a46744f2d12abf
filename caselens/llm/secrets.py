"""Secrets in documents: patterns, and encoded keys confirmed by structure.

Patterns find assignments to secret names, access keys and long hex strings.
Runs of base64 or hex are decoded, and reported as well if what they hold is
built like a key: DER whose nested lengths add up, an SSH key's chain of
length-prefixed fields, or a signed token whose header names its algorithm.

A key may begin anywhere in a run.  Its line ends may be escaped, as in JSON,
and a whole key file may be encoded once more.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.words import pieces

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMED = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Line ends, also as strings of code and JSON have them.
LINE_END = r"(?:\r?\n|(?:\\+r)?\\+n)"
LINE_ENDS = re.compile(LINE_END)
LINE = re.compile(r"[A-Za-z0-9+/_-]*")
ENCODED = re.compile(rf"([A-Za-z0-9+/_-]{{24,}})(?:{LINE_END}[A-Za-z0-9+/_-]{{16,}})*={{0,2}}")
# The last line of a key may be of any length.
LAST_LINE = re.compile(rf"{LINE_END}[A-Za-z0-9+/]{{1,15}}={{0,2}}(?![A-Za-z0-9+/=])")
# DER opens with a sequence of at least 16 bytes, SSH with the length of a name
# and that name, or with that of its format.  The others are "-----BEGIN" at any
# place in a group of three bytes.
KEY_START = re.compile(
    r"(?P<der>M(?=[B-I][A-Za-z0-9+/_-]{22}))|(?P<ssh>AAAA(?=[A-P][A-Za-z0-9+/_-](?:Nz|Vj|Nr))|b3BlbnNzaC1rZXktdjE)"
    r"|(?P<file>LS0tLS1CRUdJTi|LS0tQkVHSU4g|LS0tLUJFR0lO)")
# What can't follow a key without padding.
GOES_ON = re.compile(r"(?!--)[A-Za-z0-9+/_-]")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
HEX_KEY = re.compile(r"[0-9A-Fa-f]{48,}")
# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "token", "der_key", "ssh_key")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _decoded(text: str) -> bytes:
    plain = re.sub(r"\\+[rn]|[\r\n=]", "", text).translate(str.maketrans("-_", "+/"))
    plain = plain[: len(plain) - (len(plain) % 4 == 1)]
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return b""


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data``; else None."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at : at + n]), at + n
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def is_der_key(data: bytes) -> bool:
    """A sequence of integers, keys or algorithms, as key files have it."""
    outer = der_parts(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = der_parts(outer[0][1])
    if not inner or len(inner) < 2 or any(tag == 0x30 and der_parts(x) is None for tag, x in inner):
        return False
    tags = [tag for tag, _ in inner]
    return tags[:2] == [0x02, 0x30] or tags[:2] == [0x02, 0x04] or tags[:2] == [0x30, 0x03] or (len(tags) >= 2 and set(tags) == {0x02})


def is_ssh_key(data: bytes) -> bool:
    """The private key format, or a public key: fields with their lengths."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4])
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) > 1 and re.match(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+$", fields[0]) is not None


def is_signed_token(text: str) -> bool:
    """Three parts, of which the first names an algorithm."""
    try:
        head = json.loads(_decoded(text.split(".")[0]))
    except ValueError:
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str)


def _characters(text: str, at: int, n: int) -> tuple[str, int] | None:
    """The next ``n`` characters of base64, over line ends, and their end."""
    parts = []
    while True:
        line = LINE.match(text, at, at + n)
        parts.append(line[0])
        n, at = n - len(line[0]), line.end()
        if not n:
            return "".join(parts), at
        end = LINE_ENDS.match(text, at)
        if not end or not line[0]:
            return None
        at = end.end()


def _der_end(text: str, start: int) -> int | None:
    """Where the DER key ends that begins at ``start``; None if it is none."""
    head = _characters(text, start, 8)
    data = _decoded(head[0]) if head else b""
    if data[:1] != b"\x30":
        return None
    n = data[1] & 0x7F if data[1] & 0x80 else 0
    if n > 4:
        return None
    size = 2 + n + (int.from_bytes(data[2 : 2 + n]) if n else data[1])
    found = _characters(text, start, -(-size * 4 // 3))
    if not found or not is_der_key(_decoded(found[0])):
        return None
    end = found[1]
    padded = end + len(re.match("={0,2}", text[end : end + 2])[0])
    return None if padded == end and GOES_ON.match(text, end) else padded


def _ends(text: str, start: int) -> list[int]:
    """Where a run of base64 from ``start`` may end: after a short last line,
    before it, or after its first line."""
    found = ENCODED.match(text, start)
    if not found:
        return []
    last = LAST_LINE.match(text, found.end())
    return [*([last.end()] if last else []), found.end(), found.end(1)]


def encoded_keys(text: str) -> list[Span]:
    """Keys in base64, none inside another."""
    found, at = [], 0
    while m := KEY_START.search(text, at):
        start, at = m.start(), m.start() + 1
        spans: list[Span] = []
        if m["der"]:
            if end := _der_end(text, start):
                spans = [Span(start, 4, end)]
        elif m["ssh"]:
            spans = [Span(start, 5, end) for end in _ends(text, start) if is_ssh_key(_decoded(text[start:end]))][:1]
        elif ends := _ends(text, start):
            files = {end: _decoded(text[start:end]).decode("latin-1") for end in ends}
            end = next((end for end, file in files.items() if file.rstrip().endswith("-----")), ends[-2])
            spans = [Span(start, kind, end) for kind in sorted({s.kind for s in encoded_keys(files[end])})]
        if spans:
            found += spans
            at = spans[0].end
    return found


def find_secrets(text: str) -> list[Span]:
    """All spans of a text in code points, by start, then kind."""
    found = []
    if NAMED.search(text):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [Span(m.start(), 3, m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    found += encoded_keys(text)
    for m in HEX_KEY.finditer(text):
        if m[0].startswith("30"):
            if is_der_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
                found.append(Span(m.start(), 4, m.end()))
        elif m[0].startswith("000000") and is_ssh_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            found.append(Span(m.start(), 5, m.end()))
    return sorted(found)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for part in pieces(batches):
        spans = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(x)] if x else [] for x in part.column("text").to_pylist()]
        yield pa.record_batch({"id": part.column("id"), "spans": pa.array(spans, kind)})


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, an array of (kind, start, end) in code points
    by start, for each row of ``docs``.  Null and empty texts have none."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scanned, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)
