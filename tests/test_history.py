"""The case table at any export time equals a replay of the batches."""

from __future__ import annotations

from caselens.operators import history
from caselens.operators.clean import EXPORT_COLUMNS
from caselens.sources.tables import read_table


def _rows(spark, *rows):
    filled = [{**dict.fromkeys(EXPORT_COLUMNS, ""), **r} for r in rows]
    return spark.createDataFrame(filled, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))


def test_periods(spark):
    old = _rows(spark, {"source_file": "a", "exported_at": "2026-01", "cause": "x", "title": "t"}, {"source_file": "b", "exported_at": "2026-01", "court": "c"})
    new = _rows(
        spark, {"source_file": "a", "exported_at": "2026-02", "cause": " x ", "title": "t"}, {"source_file": "a", "exported_at": "2026-03", "cause": "y", "title": "s"},
        {"source_file": "a", "exported_at": "2026-03", "cause": "y", "title": "nan"}, {"source_file": "a", "exported_at": "2026-04", "cause": "x", "title": "s"})
    found = history.case_history(old, new, new)
    got = [(r.source_file, r.valid_from, r.valid_to, r.cause, r.title, r.changed) for r in found.orderBy("source_file", "valid_from").collect()]
    assert got == [("a", "2026-01", "2026-03", "x", "t", []), ("a", "2026-03", "2026-04", "y", "s", ["cause", "title"]),
                   ("a", "2026-04", None, "x", "s", ["cause"]), ("b", "2026-01", None, "", "", [])]


def test_replay(spark, sf01):
    from caselens.operators.clean import clean_strings

    tables = [read_table(spark, sf01, t) for t in ("case_export", "case_archive")]
    found = history.case_history(*tables).cache()
    rows = [r.asDict() for t in tables for r in clean_strings(t).collect()]
    state = {}
    for at in sorted({r["exported_at"] for r in rows}):
        batch = {}
        for r in rows:
            if r["exported_at"] == at:
                batch[r["source_file"]] = max(batch.get(r["source_file"], ()), tuple(r[c] for c in history.VALUES))
        state |= batch
        assert {r.source_file: tuple(r[c] for c in history.VALUES) for r in history.as_of(found, at).collect()} == state
