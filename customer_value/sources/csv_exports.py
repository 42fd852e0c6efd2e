"""Folders of CSV exports to ledger lines, each file's columns matched by its own header.

Exports name their columns in one of two published ways and order them freely.
The first line of each file is read before the job, a few bytes per file; files
with the same header are then one Spark scan, so a column never depends on its
position and a record that doesn't fit its header stops the job. Quoted text may
hold line breaks, which makes a file the smallest unit of work.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.sources.ledger import INVOICE_LINE_SCHEMA, LEDGER_COLUMNS
from customer_value.sources.workbooks import HEADER_TO_COLUMN

BYTE_ORDER_MARK = "\ufeff"
#: Stands for quoted empty text while Spark reads, so that it stays distinct from an empty cell.
EMPTY_TEXT = "\ue000"
LONGEST_HEADER = 1 << 16
HEADERS_AT_A_TIME = 32


class UnknownHeader(ValueError):
    """A file's header lacks a ledger column, or names one twice."""


def export_files(spark: SparkSession, path: str) -> list[str]:
    """All ``.csv`` files under ``path``, at any depth."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).load(path)
    return sorted(r["path"] for r in listed.where("length > 0").select("path").collect())


def file_header(spark: SparkSession, file: str) -> tuple[tuple[str, ...], bool]:
    """The column names in the first line of a file, and whether a carriage return ends its lines."""
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        line = stream.readNBytes(LONGEST_HEADER).partition(b"\n")[0].decode("utf-8", "replace")
    finally:
        stream.close()
    names = next(csv.reader([line.removeprefix(BYTE_ORDER_MARK).removesuffix("\r")]), ())
    return tuple(names), line.endswith("\r")


def ledger_places(header: tuple[str, ...], file: str) -> dict[str, int]:
    """Where each ledger column stands in a header."""
    places = defaultdict(list)
    for at, name in enumerate(header):
        if column := HEADER_TO_COLUMN.get(name.strip()):
            places[column].append(at)
    wrong = [c for c in LEDGER_COLUMNS if len(places[c]) != 1]
    if wrong:
        raise UnknownHeader(f"{file}: its header must name these columns exactly once: {', '.join(wrong)}")
    return {c: at for c, (at,) in places.items()}


def converted(cell: Column, name: str, kind: T.DataType, timestamp_format: str | None) -> Column:
    """A cell as its ledger type. Blank cells are null; any other text that can't be read stops the job."""
    if isinstance(kind, T.StringType):
        return F.when(cell == EMPTY_TEXT, "").otherwise(cell)
    text = F.trim(F.replace(cell, F.lit(EMPTY_TEXT), F.lit("")))
    text = F.when(text != "", text)
    if isinstance(kind, T.LongType):  # spreadsheets write whole numbers with a decimal point
        value = F.regexp_replace(text, r"\.0*$", "").try_cast(kind)
    elif isinstance(kind, T.TimestampNTZType) and timestamp_format:
        value = F.to_timestamp_ntz(text, F.lit(timestamp_format))
    else:
        value = text.try_cast(kind)
    unreadable = F.raise_error(F.concat(F.lit(f"{name} can't be read: "), text))
    return F.when(text.isNotNull() & value.isNull(), unreadable).otherwise(value)


def read_csv_exports(spark: SparkSession, path: str, timestamp_format: str | None = None) -> DataFrame:
    """The eight ledger columns of every record in the ``.csv`` files under ``path``.

    Text is kept as it is, and quoted empty text is not null. (Only where lines
    end in a carriage return, one at the end of the last column is taken for the
    line's.) Times are read as
    ISO dates and times unless ``timestamp_format`` gives a pattern, for example
    ``M/d/yyyy H:mm``. Raises ``UnknownHeader`` before reading any record if a
    file lacks a ledger column under both of its names; a folder without records
    gives no rows.
    """
    files = export_files(spark, path)
    with ThreadPoolExecutor(HEADERS_AT_A_TIME) as pool:
        headers = list(pool.map(lambda file: file_header(spark, file), files))
    alike = defaultdict(list)
    for file, header in zip(files, headers):
        alike[header].append(file)
    kinds = {f.name: f.dataType for f in INVOICE_LINE_SCHEMA.fields if f.name in LEDGER_COLUMNS}
    lines = spark.createDataFrame([], T.StructType([T.StructField(c, kinds[c]) for c in LEDGER_COLUMNS]))
    for (header, returns), same in alike.items():
        places = ledger_places(header, same[0])
        cells = spark.read.csv(
            same,
            schema=T.StructType([T.StructField(f"cell_{i}", T.StringType()) for i in range(len(header))]),
            header=True,
            multiLine=True,
            mode="FAILFAST",
            lineSep="\n",  # any other setting changes the line breaks within quoted text
            quote='"',
            escape='"',
            emptyValue=EMPTY_TEXT,
            nullValue="",
        )
        if returns:
            last = f"cell_{len(header) - 1}"
            bare = F.regexp_replace(last, r"\r\z", "")
            cells = cells.withColumn(last, F.when(bare != "", bare))
        lines = lines.unionByName(
            cells.select(*[converted(F.col(f"cell_{places[c]}"), c, kinds[c], timestamp_format).alias(c) for c in LEDGER_COLUMNS])
        )
    return lines
