"""Spreadsheet files: a Spark data source that writes tables as XLSX.

Each task streams its rows straight into a zipped sheet, so no task holds a
workbook, and starts another one where the format's row limit ends a sheet.
Files are written under a hidden name and get their own when the whole job has
succeeded.  A failed job leaves no workbook, at most hidden files of tasks that
ended after it.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# The most that a sheet and a cell can hold.
SHEET_ROWS, CELL_CHARACTERS = 1_048_576, 32_767

_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPES}.sheet.main+xml"/><Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_TYPES}.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{_SHEET}" xmlns:r="{_OFFICE}"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" Type="{_OFFICE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}
# Characters that XML can't hold, and text that looks like their escape.
_UNSAFE = re.compile(r"[\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4}_)")


def cell(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int) and abs(value) < 10**15 or isinstance(value, float) and value - value == 0:
        return f"<c><v>{value!r}</v></c>"
    text = _UNSAFE.sub(lambda c: f"_x{ord(c[0]):04X}_", str(value)[:CELL_CHARACTERS])
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


class Workbook:
    """One workbook with one sheet, written row by row to a file object."""

    def __init__(self, out, columns: list[str]):
        self.out = out
        self.archive = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED)
        for name, text in PARTS.items():
            self.archive.writestr(name, _HEAD + text)
        self.sheet = self.archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(f'{_HEAD}<worksheet xmlns="{_SHEET}"><sheetData>'.encode())
        self.rows = 0
        self.add([columns])

    def add(self, rows: list) -> None:
        self.rows += len(rows)
        self.sheet.write("".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows).encode())

    def close(self) -> None:
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.archive.close()
        self.out.close()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if re.match(r"[a-z][a-z0-9+.-]*:/", path, re.I) else (fs.LocalFileSystem(), path)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WorkbookWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns, self.job = folder.rstrip("/"), columns, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _open(self.folder)
        names, book = [], None
        for batch in iterator:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            while rows:
                if book is None:
                    names.append(f"{self.job}-{uuid.uuid4().hex}.xlsx")
                    book = Workbook(system.open_output_stream(f"{root}/.{names[-1]}"), self.columns)
                room = SHEET_ROWS - book.rows
                book.add(rows[:room])
                rows = rows[room:]
                if book.rows == SHEET_ROWS:
                    book.close()
                    book = None
        if book is not None:
            book.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _open(self.folder)
        names = [name for m in messages if m for name in m.names]
        for i, name in enumerate(names):
            system.move(f"{root}/.{name}", f"{root}/part-{i:05d}-{self.job}.xlsx")
        if not names:
            Workbook(system.open_output_stream(f"{root}/part-00000-{self.job}.xlsx"), self.columns).close()
        self._drop_unfinished()

    def abort(self, messages: list[Written | None]) -> None:
        self._drop_unfinished()

    def _drop_unfinished(self) -> None:
        """Remove what failed tasks of this job have left."""
        system, root = _open(self.folder)
        for file in system.get_file_info(fs.FileSelector(root)):
            if file.base_name.startswith(f".{self.job}-"):
                system.delete_file(file.path)


class WorkbookSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def writer(self, schema, overwrite: bool) -> WorkbookWriter:
        folder = self.options["path"]
        system, root = _open(folder)
        if overwrite:
            raise ValueError("workbooks are never overwritten; name a new folder")
        system.create_dir(root, recursive=True)
        return WorkbookWriter(folder, schema.names)


def write_workbooks(df: DataFrame, folder: str) -> None:
    """Write ``df`` as XLSX workbooks of one sheet with a header, one or more
    for each partition, to ``folder``, a path or URI that all executors can
    write to.  A folder that has workbooks gets more of them.

    Text stays text, numbers are numbers, nulls are empty cells, and anything
    else is written as text.  Cells are cut at 32,767 characters, the most that
    the format allows.  An empty table gives one workbook with a header."""
    df.sparkSession.dataSource.register(WorkbookSource)
    df.write.format("xlsx").mode("append").save(folder)
