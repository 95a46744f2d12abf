"""Workbooks read back cell by cell."""

from __future__ import annotations

import os
import re
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from caselens.sources import workbooks

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def read(folder):
    """The rows of each workbook, as text or numbers."""
    books = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".crc"):
            continue
        with zipfile.ZipFile(os.path.join(folder, name)) as file:
            for part in file.namelist():
                ElementTree.fromstring(file.read(part))
            sheet = ElementTree.fromstring(file.read("xl/worksheets/sheet1.xml"))
        value = lambda c: None if not len(c) else float(c[0].text) if c[0].tag == f"{NS}v" else re.sub("_x(....)_", lambda m: chr(int(m[1], 16)), c[0][0].text or "")
        books.append([tuple(map(value, row)) for row in sheet.iter(f"{NS}row")])
    return books


def test_round_trip_over_several_sheets(spark, tmp_out, monkeypatch):
    rows = [(i, f"案 {i}\n<&> \x01 _x0041_ ", i / 4, None if i % 2 else "") for i in range(25)]
    df = spark.createDataFrame(rows, "n int, `案号` string, rate double, blank string")
    folder = os.path.join(tmp_out, "books")
    workbooks.write_workbooks(df.repartition(3), folder)
    books = read(folder)
    assert len(books) == 3 and all(b[0] == ("n", "案号", "rate", "blank") for b in books)
    assert sorted(r for b in books for r in b[1:]) == [tuple(r) for r in rows]


def test_a_full_sheet_starts_another_workbook(tmp_out, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(workbooks, "SHEET_ROWS", 4)
    writer = workbooks.WorkbookWriter(tmp_out, ["n"])
    writer.commit([writer.write(iter([pa.record_batch({"n": [1, 2]}), pa.record_batch({"n": list(range(3, 9))})]))])
    assert sorted(len(b) for b in read(tmp_out)) == [3, 4, 4]


def test_failed_jobs_leave_nothing_and_empty_tables_a_header(spark, tmp_out):
    bad = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("no"))).otherwise(F.col("id")).cast("string").alias("x"))
    with pytest.raises(Exception):
        workbooks.write_workbooks(bad, tmp_out)
    assert [x for x in os.listdir(tmp_out) if not x.startswith(".")] == []
    workbooks.write_workbooks(spark.createDataFrame([], "x string"), os.path.join(tmp_out, "empty"))
    assert read(os.path.join(tmp_out, "empty")) == [[("x",)]]
    assert workbooks.cell("y" * 40_000).count("y") == 32_767
