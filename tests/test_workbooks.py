"""The workbook reader against workbooks built here with known cell values.

Each test workbook is a minimal .xlsx written with the standard library's zip
writer; the rows are made up for the test and cover shared and inline
strings, number cells in text columns, date serials, blank cells, repeated
rows and a workbook without the wanted sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

from customer_value.sources.workbooks import ROWS_AT_A_TIME, read_workbooks, sheet_rows

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _col(i: int) -> str:
    return chr(65 + i)


def _sheet_xml(rows, shared: list[str]) -> str:
    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for i, value in enumerate(row):
            ref = f"{_col(i)}{r}"
            if value is None:
                continue
            if isinstance(value, tuple) and value[0] == "inline":
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value[1]}</t></is></c>')
            elif isinstance(value, str):
                if value not in shared:
                    shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value!r}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{NS}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def make_workbook(sheets: dict[str, list]) -> bytes:
    shared: list[str] = []
    parts = {f"xl/worksheets/sheet{i + 1}.xml": _sheet_xml(rows, shared) for i, rows in enumerate(sheets.values())}
    book = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, name in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{strings}</sst>')
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


# 2010-12-01 08:26:00 as a serial day count from 1899-12-30.
SERIAL = 40513 + (8 * 3600 + 26 * 60) / 86400.0

ROWS = [
    HEADER,
    ["536365", "85123A", "WHITE HANGING HEART", 6.0, SERIAL, 2.55, 17850.0, "United Kingdom"],
    ["536365", "85123A", "WHITE HANGING HEART", 6.0, SERIAL, 2.55, 17850.0, "United Kingdom"],
    [536366.0, 22633.0, ("inline", " Hand Warmer "), 6.0, SERIAL + 0.5, 1.85, None, "France"],
    ["C536379", "D", "Discount", -1.0, SERIAL, 27.5, 14527.0, None],
]


def test_reads_named_sheet_of_every_workbook(spark):
    wanted = make_workbook({"Year 2009-2010": [HEADER, ["1", "X", "old", 1.0, SERIAL, 1.0, 1.0, "UK"]], "Year 2010-2011": ROWS})
    other = make_workbook({"Year 2009-2010": [HEADER, ["2", "Y", "only old", 1.0, SERIAL, 1.0, 2.0, "UK"]]})
    files = spark.createDataFrame([("a.xlsx", wanted), ("b.xlsx", other)], "file_name string, content binary")
    got = sorted(read_workbooks(files, "Year 2010-2011").collect(), key=lambda r: (r["invoice"], r["customer_id"] or 0))
    t0 = dt.datetime(2010, 12, 1, 8, 26)
    expected = sorted(
        [
            ("a.xlsx", "536365", "85123A", "WHITE HANGING HEART", 6.0, t0, 2.55, 17850, "United Kingdom"),
            ("a.xlsx", "536365", "85123A", "WHITE HANGING HEART", 6.0, t0, 2.55, 17850, "United Kingdom"),
            ("a.xlsx", "536366", "22633", " Hand Warmer ", 6.0, t0 + dt.timedelta(hours=12), 1.85, None, "France"),
            ("a.xlsx", "C536379", "D", "Discount", -1.0, t0, 27.5, 14527, None),
        ],
        key=lambda r: (r[1], r[7] or 0),
    )
    assert [tuple(r) for r in got] == expected


def test_memory_does_not_grow_with_the_rows_of_a_sheet():
    peaks = []
    for n in (2_000, 40_000):
        content = make_workbook({"Data": [HEADER, *([float(i), 1.0, ("inline", f"thing {i}"), 1.0, SERIAL, 1.0, 2.0, None] for i in range(n))]})
        tracemalloc.start()
        assert sum(1 for _ in sheet_rows(content, "Data")) == n
        peaks.append(tracemalloc.get_traced_memory()[1] - len(content))
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_long_sheets_arrive_whole(spark):
    n = 2 * ROWS_AT_A_TIME + 1
    content = make_workbook({"Data": [HEADER, *([float(i), 1.0, ("inline", "x"), 1.0, SERIAL, 1.0, 2.0, None] for i in range(n))]})
    files = spark.createDataFrame([("a.xlsx", content)], "file_name string, content binary")
    assert sorted(int(r.invoice) for r in read_workbooks(files, "Data").collect()) == [*range(n)]
