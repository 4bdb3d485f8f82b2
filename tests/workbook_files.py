"""Small .xlsx files for tests, written cell by cell."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
BILL_HEADER = ("provider", "SKU Description", "Product category", "Usage category", "Total emissions kgCO2")
USAGE_HEADER = ("provider", "SKU Description", "Project", "Region", "Emissions kgCO2 % of total emissions")
FILES = "path string, modificationTime timestamp, content binary"


def _cell(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f"<c><v>{value!r}</v></c>"


def _sheet(rows) -> str:
    lines = "".join(f'<row r="{i}">{"".join(map(_cell, row))}</row>' for i, row in enumerate(rows, 1))
    return f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>'


def workbook(bill, usage, bill_header=BILL_HEADER, usage_header=USAGE_HEADER) -> bytes:
    """A workbook with the sheets SKUs and Projects."""
    names = {"SKUs": [bill_header, *bill], "Projects": [usage_header, *usage]}
    sheets = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
    rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="ws"/>' for i in range(1, 3))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, rows in enumerate(names.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet(rows))
    return out.getvalue()


def files(spark, books: dict[str, tuple[int, bytes]]):
    """Workbooks as files: {name: (day of June 2026, content)}."""
    rows = [(name, dt.datetime(2026, 6, day, tzinfo=dt.timezone.utc), content) for name, (day, content) in books.items()]
    return spark.createDataFrame(rows, FILES)
