"""Workbooks are read cell by cell, and a mart built from files equals one built from the same rows as tables."""

from __future__ import annotations

import csv
import io
import zipfile
from xml.sax.saxutils import escape

import pytest
from marketmart.sources.workbook import plain_number, sheet_rows, workbook_rows

from conftest import rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheets: dict[str, list[list]], styles: str = "") -> bytes:
    """A small workbook: texts inline, numbers as number cells, None left out, ready XML kept."""
    def cell(at: int, row: int, value) -> str:
        name = f"{chr(65 + at)}{row}"
        if isinstance(value, str) and value.startswith("<c"):
            return value.replace("<c", f'<c r="{name}"', 1)
        return f'<c r="{name}"><v>{value}</v></c>' if not isinstance(value, str) else \
            f'<c r="{name}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f"<workbook {MAIN} {RELATIONS}><sheets>" + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><t>one</t></si><si><r><t>t</t></r><r><t>wo</t></r><rPh><t>x</t></rPh></si></sst>")
        if styles:
            book.writestr("xl/styles.xml", styles)
        for i, lines in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>" + "".join(
                f'<row r="{r}">' + "".join(cell(c, r, v) for c, v in enumerate(line) if v is not None) + "</row>"
                for r, line in enumerate(lines, 1) if line) + "</sheetData></worksheet>")
    return out.getvalue()


def test_cells_of_a_workbook():
    styles = f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy/m/d"/><numFmt numFmtId="171" formatCode="0&quot;d&quot;"/>' \
             '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>'
    book = workbook({"a": [['<c t="s"><v>0</v></c>', None, '<c t="s"><v>1</v></c>', "700.0", 700.0, "1.50"], [],
                           ['<c s="1"><v>45778.5</v></c>', '<c s="2"><v>45778</v></c>', '<c s="3"><v>7E2</v></c>', '<c t="b"><v>1</v></c>', "<c/>"]],
                     "b": [[""]]}, styles)
    assert list(workbook_rows(book)) == [
        ("a", 0, 0, ["one", None, "two", "700.0", "700", "1.50"]),
        ("a", 0, 2, ["2025-05-01 12:00:00", "2025-05-01 00:00:00", "700", "TRUE", None]),
        ("b", 1, 0, [None])]
    assert [plain_number(v) for v in ("0", "100", "-1.250", "1E+3", "2339476.0")] == ["0", "100", "-1.25", "1000", "2339476"]


def test_broken_workbooks_give_no_rows(spark):
    good = workbook({"a": [["x"]] * 3})
    late = workbook({"a": [["x"]] * 6000 + [['<c t="s"><v>9</v></c>']]})
    files = [("good", good), ("cut", good[:200]), ("empty", b""), ("null", None), ("late", late)]
    got = sheet_rows(spark.createDataFrame(files, "file_path string, content binary")).collect()
    assert sorted((r.file_path, r.cells) for r in got if r.cells) == [("good", ["x"])] * 3
    assert sorted(r.file_path for r in got if r.cells is None) == ["cut", "empty", "late", "null"]


def _csv(lines: list[list], encoding: str) -> bytes:
    out = io.StringIO(newline="")
    csv.writer(out).writerows(lines)
    return out.getvalue().encode(encoding)
