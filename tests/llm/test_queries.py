"""The named corpus jobs over whole tables with nulls and repeated rows, each
column against plain Python."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import re
import zlib

import pytest

from caselens.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def fold(doc_id, folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


def same(found, want):
    assert collections.Counter(map(tuple, found)) == collections.Counter(want)


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_benchmark_contamination(spark, folder, texts):
    words = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(item.text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(item.item_id)
    sizes, want = {len(x) for x in windows}, []
    for doc_id, text in texts:
        w, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if (found := windows.get(tuple(w[k : k + size]))) is not None:
                    hit.update(range(k, k + size))
                    items |= found
        items.discard(None)
        want.append((doc_id, len(w), len(hit), len(items), digest(sorted(map(str, items))), len(hit) > 0 and 20 * len(hit) >= len(w)))
    same(queries.benchmark_contamination(spark, folder).collect(), want)


def test_quality_votes(spark, folder, texts):
    want = []
    for doc_id, text in texts:
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(3)}
        want.append((doc_id, len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), len(w) < 50 or 2 * len(again) > len(w)))
    found = queries.quality_votes(spark, folder).collect()
    same([r[:7] for r in found], want)
    assert all(r.kept == (not r.base_failed and r.quality >= 0.5) for r in found) and {r.kept for r in found} == {True, False}


def test_document_secrets(spark, folder, texts):
    kinds = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16),
    }
    want = []
    for doc_id, text in texts:
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, part, least)) in enumerate(kinds.items()) for m in pattern.finditer(text or "") if len(m[part]) >= least]
        count = collections.Counter(i for _, i, _ in spans)
        want.append((doc_id, count[0], count[1], count[2], digest([x for *_, x in sorted(spans)])))
    found = queries.document_secrets(spark, folder).collect()
    same([r[:5] for r in found], want)
    assert all(digest([x for x in r.spans.split(",") if x.split(":")[0] in kinds]) == r.base_sha256 for r in found)


def test_document_scores(spark, folder, texts):
    tokens = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]) for i, text in texts]
    counts = collections.Counter(x for i, t in tokens if fold(i, 5) != 1 for x in t)
    total = sum(counts.values())
    floor = math.log10(total + 0.5 * (len(counts) + 1))
    want = [(i, fold(i, 5) == 1, len(t), sum(x in counts for x in t), total, round(sum(math.log10(counts[x] + 0.5) - floor for x in t), 4)) for i, t in tokens]
    found = queries.document_scores(spark, folder).collect()
    same([(*r[:5], round(r.base_score, 4)) for r in found], want)
    assert all(r.score < 0 for r in found)


def test_document_shards(spark, folder, texts):
    found = queries.document_shards(spark, folder).collect()
    same([r[:3] for r in found], [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts])
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)}
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8)) and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_folds_and_decisions_of_learned_jobs(spark, folder, texts):
    found = queries.quality_scores(spark, folder).collect()
    same([r[:2] for r in found], [(i, fold(i, 5) == 0) for i, _ in texts])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    found = queries.document_languages(spark, folder).collect()
    same([(*r[:2], r.lang_pred == "und") for r in found], [(i, fold(i, 4) == 2, not any(c.isalpha() for c in t or "")) for i, t in texts])
    assert all(0 <= r.score <= 1 for r in found)


def test_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = queries.page_texts(spark, folder).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    same([(r.page_id, r.url) for r in found], [(r.page_id, r.url) for r in pages])
    first = {}
    for r in pages:
        if r.page_id is not None:
            first[r.html or ""] = min(r.page_id, first.get(r.html or "", r.page_id))
    want = []
    for r in pages:
        body, again = (r.html or "").encode(), first.get(r.html or "", r.page_id) != r.page_id
        want.append((r.page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if again else "response", first[r.html or ""] if again else None))
    same(queries.page_archives(spark, folder).collect(), want)


def test_source_mixture(spark, folder, texts):
    found = queries.source_mixture(spark, folder).collect()
    same([r[:2] for r in found], [(i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in texts])
    assert all(0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6 for r in found)
