"""Spreadsheet exports (.xlsx) to invoice lines, read in parallel across files.

A workbook cannot be split, so the unit of parallelism is the file: the table
of files is spread over tasks by file name and each task parses its own
workbooks inside ``mapInPandas``.  A sheet is parsed as it is read and handed
on in batches, so its length doesn't matter for memory.  Parsing reads cell values only (shared and
inline strings, numbers, booleans, blanks) with the standard library's zip
and XML readers; styles are not needed because every column's meaning comes
from its header.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SHEET = "Year 2010-2011"

# Header cell text of each data column, in both published namings, and the ledger column it fills.
HEADER_TO_COLUMN = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
    "InvoiceNo": "invoice",
    "UnitPrice": "price",
    "CustomerID": "customer_id",
}

WORKBOOK_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of the 1900 date system as spreadsheets count it.
SERIAL_EPOCH = dt.datetime(1899, 12, 30)
#: Rows of a sheet that a task holds before it hands them on.
ROWS_AT_A_TIME = 5000
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# The parser needs only the standard library and pandas, so its functions are
# sent to executors by value: parsing works whether or not this package is
# installed on the executors' Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    """Zip member holding the worksheet named ``sheet``, or None."""
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{_REL}id")
            break
    if rel_id is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def _elements(z: zipfile.ZipFile, part: str, within: str, name: str) -> Iterator[ET.Element]:
    """The elements ``name`` directly within ``within``, each parsed when its turn comes and dropped afterwards."""
    with z.open(part) as stream:
        parent = None
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start" and element.tag == _MAIN + within:
                parent = element
            elif event == "end" and element.tag == _MAIN + name:
                yield element
                parent.clear()


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    items = _elements(z, "xl/sharedStrings.xml", "sst", "si")
    return ["".join(t.text or "" for t in item.iter(f"{_MAIN}t")) for item in items]


def _cell_value(cell: ET.Element, shared: list[str]):
    """(value, is_text): text cells give str, number cells float, blanks None."""
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t")), True
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, False
    if kind == "s":
        return shared[int(v.text)], True
    if kind in ("str", "e"):
        return v.text, True
    if kind == "b":
        return float(v.text), False
    return float(v.text), False


def sheet_rows(content: bytes, sheet: str) -> Iterator[dict]:
    """Rows below the header of ``sheet`` as dicts of ledger columns, one at a time; none without that sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is not None and part in z.namelist():
            yield from _ledger_rows(_elements(z, part, "sheetData", "row"), _shared_strings(z), sheet)


def _ledger_rows(rows: Iterator[ET.Element], shared: list[str], sheet: str) -> Iterator[dict]:
    header: dict[int, str] | None = None
    for row in rows:
        cells = {}
        at = -1
        for cell in row.iter(f"{_MAIN}c"):
            m = _CELL_REF.match(cell.get("r", ""))
            at = _column_index(m.group(1)) if m else at + 1  # a cell without a reference follows the one before
            cells[at] = _cell_value(cell, shared)
        if header is None:
            header = {
                i: HEADER_TO_COLUMN[str(v).strip()]
                for i, (v, _) in cells.items()
                if v is not None and str(v).strip() in HEADER_TO_COLUMN
            }
            if missing := set(HEADER_TO_COLUMN.values()) - set(header.values()):
                raise ValueError(f"sheet {sheet!r} lacks columns for {sorted(missing)}")
            continue
        record = {name: None for name in HEADER_TO_COLUMN.values()}
        for i, name in header.items():
            if i in cells:
                record[name] = _convert(name, *cells[i])
        yield record


def _digits(value: float) -> str:
    return str(int(value)) if float(value).is_integer() else repr(value)


def _convert(name: str, value, is_text: bool):
    if value is None:
        return None
    if name in ("invoice", "stock_code"):
        return value if is_text else _digits(value)
    if name in ("description", "country"):
        return value if is_text else _digits(value)
    if name in ("quantity", "price"):
        return float(value) if not is_text else _to_float(value)
    if name == "customer_id":
        number = value if not is_text else _to_float(value)
        return None if number is None else int(round(number))
    if name == "invoice_ts":
        if is_text:
            return dt.datetime.fromisoformat(value.strip()) if value.strip() else None
        seconds = round(float(value) * 86400.0)
        return SERIAL_EPOCH + dt.timedelta(seconds=seconds)
    return value


def _to_float(text: str):
    """The number that a text cell holds; blank is None, and any other text is an error, not a lost value."""
    return float(text) if text.strip() else None


def _parse_batches(sheet: str):
    columns = [f.name for f in WORKBOOK_LINE_SCHEMA.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)
                while some := list(islice(rows, ROWS_AT_A_TIME)):
                    frame = pd.DataFrame(some)
                    frame.insert(0, "file_name", name)
                    frame["customer_id"] = frame["customer_id"].astype("Int64")
                    frame["quantity"] = frame["quantity"].astype("float64")
                    frame["price"] = frame["price"].astype("float64")
                    frame["invoice_ts"] = pd.to_datetime(frame["invoice_ts"])
                    yield frame[columns]

    return parse


def read_workbooks(files: DataFrame, sheet: str = DEFAULT_SHEET, partitions: int | None = None) -> DataFrame:
    """One row per sheet row of every workbook in ``files`` (file_name, content).

    Workbooks without the sheet add nothing.  The files are hash-spread by
    name over ``partitions`` tasks (by default one per file up to the
    cluster's parallelism), so parsing runs in parallel across files.
    """
    spark = files.sparkSession
    if partitions is None:
        n = files.select("file_name").count()
        partitions = max(1, min(n, spark.sparkContext.defaultParallelism * 4))
    spread = files.select("file_name", "content").repartition(partitions, "file_name")
    return spread.mapInPandas(_parse_batches(sheet), WORKBOOK_LINE_SCHEMA)


def read_workbook_folder(spark: SparkSession, path: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Read every ``.xlsx`` file under ``path`` (one task per file) and parse ``sheet``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    )
    return read_workbooks(files, sheet)
