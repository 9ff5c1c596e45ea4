"""Read the sheets of Excel workbooks (`.xlsx`) from their bytes.

A workbook is a zip archive of XML files. Each task streams the rows of the workbooks it gets; a sheet holds
at most 1,048,576 rows, so no workbook outgrows a task. Only the table of shared texts is held in memory.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHEET_ROWS = "file_path string, sheet string, sheet_no long, row_no long, cells array<string>"
BATCH_ROWS = 5_000
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
DATE_FORMATS = {*range(14, 23), *range(45, 48)}   # built-in number formats that show dates and times
UNREADABLE = (zipfile.BadZipFile, ElementTree.ParseError, zlib.error, KeyError, ValueError, IndexError, EOFError,
              NotImplementedError, RuntimeError, ArithmeticError)


def _elements(book: zipfile.ZipFile, name: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements `tag` of an XML file, in order; each is cleared once the next is asked for."""
    with book.open(name) as file:
        for _, element in ElementTree.iterparse(file):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _text(element: ElementTree.Element) -> str:
    """The text of a cell or shared text: its runs joined, without readings (`rPh`)."""
    out = []
    for child in element:
        tag = child.tag.rpartition("}")[2]
        if tag == "t":
            out.append(child.text or "")
        elif tag in ("r", "is"):
            out.append(_text(child))
    return "".join(out)


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    codes = {int(e.get("numFmtId")): re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", e.get("formatCode", ""))
             for e in _elements(book, "xl/styles.xml", "numFmt")}
    dates = DATE_FORMATS | {n for n, code in codes.items() if re.search("[ymdhs]", code, re.I)}
    formats = next(_elements(book, "xl/styles.xml", "cellXfs"), ())
    return {i for i, xf in enumerate(formats) if int(xf.get("numFmtId", 0)) in dates}


def plain_number(value: str) -> str:
    """A number as plain decimal text: `700.0` and `7E2` give `700`."""
    text = format(Decimal(value), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _position(reference: str) -> int:
    """The column of a cell reference from 0: `A1` gives 0, `AB7` 27."""
    at = 0
    for letter in reference.rstrip("0123456789"):
        at = at * 26 + ord(letter) - 64
    return at - 1


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, int, list[str | None]]]:
    """(sheet, sheet_no, row_no, cells) of every row of a workbook; numbers from 0, blank cells null."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        targets = {e.get("Id"): e.get("Target") for e in _elements(book, "xl/_rels/workbook.xml.rels", "Relationship")}
        shared = [_text(e) for e in _elements(book, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in book.namelist() else []
        dates = _date_styles(book)
        for sheet_no, sheet in enumerate([(e.get("name"), e.get(RELATION)) for e in _elements(book, "xl/workbook.xml", "sheet")]):
            name, path = sheet[0], posixpath.normpath(posixpath.join("/xl", targets[sheet[1]])).lstrip("/")
            row_no = -1
            for row in _elements(book, path, "row"):
                row_no = int(row.get("r", row_no + 2)) - 1
                cells: list[str | None] = []
                for cell in row:
                    at = _position(cell.get("r")) if cell.get("r") else len(cells)
                    cells += [None] * (at + 1 - len(cells))
                    cells[at] = _cell(cell, shared, dates)
                yield name, sheet_no, row_no, cells


def _cell(cell: ElementTree.Element, shared: list[str], dates: set[int]) -> str | None:
    kind, value = cell.get("t", "n"), next((e.text for e in cell if e.tag.endswith("}v")), None)
    if kind == "inlineStr":
        value = _text(cell)
    elif value and kind == "s":
        value = shared[int(value)]
    elif value and kind == "b":
        value = "TRUE" if value == "1" else "FALSE"
    elif value and kind == "n":
        if int(cell.get("s", 0)) in dates:
            return str((datetime(1899, 12, 30) + timedelta(days=float(value)) + timedelta(microseconds=500_000)).replace(microsecond=0))
        value = plain_number(value)
    return value or None


def sheet_rows(files: DataFrame) -> DataFrame:
    """Rows of all sheets of the workbooks in a table (file_path, content).

    A workbook that can't be read to its end gives a single row 0 without sheet and cells.
    """
    schema = pa.schema([("file_path", pa.string()), ("sheet", pa.string()), ("sheet_no", pa.int64()), ("row_no", pa.int64()),
                        ("cells", pa.list_(pa.string()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                held = []
                try:
                    for row in workbook_rows(content.as_py() or b""):
                        held.append((path.as_py(), *row))
                        if len(held) == BATCH_ROWS:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                            held = []
                except UNREADABLE:
                    held = [(path.as_py(), None, None, 0, None)]
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    rows = files.select("file_path", "content").mapInArrow(read, SHEET_ROWS).checkpoint()
    broken = rows.filter("sheet is null")
    return rows.join(broken.select("file_path"), "file_path", "left_anti").unionByName(broken)


def unread(files: DataFrame) -> DataFrame:
    """Files that are listed but not read: one row 0 without cells for each."""
    return files.select("file_path", F.lit(None).cast("string").alias("sheet"), F.lit(None).cast("long").alias("sheet_no"),
                        F.lit(0).cast("long").alias("row_no"), F.lit(None).cast("array<string>").alias("cells"))
