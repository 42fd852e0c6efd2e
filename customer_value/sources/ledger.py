"""The invoice-line ledger and account change log: declared schemas and readers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw line feed as the shop system delivers it.
INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The eight columns the analysis works on; a null in any of them drops a line.
LEDGER_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
]

LINE_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]

ACCOUNT_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("credit_limit", T.DoubleType()),
    ]
)

WORKBOOK_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def table_path(base: str, table: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return os.path.join(base, f"{table}.parquet")


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Compare the stored Parquet schema with ``schema`` and raise on any difference.

    Reads only the file footers.  Every declared column must be present with the
    declared type; extra stored columns are allowed and never read.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, verify: bool = True
) -> DataFrame:
    """Read Parquet with a declared schema (never inferred), checking it first."""
    if verify:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_invoice_lines(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    """All ten columns of the raw invoice-line feed at ``path``."""
    return read_declared(spark, path, INVOICE_LINE_SCHEMA, verify)


def read_account_updates(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    """The customer account change log at ``path``."""
    return read_declared(spark, path, ACCOUNT_UPDATE_SCHEMA, verify)


def read_workbook_files(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    """A table of exported workbook files: file_name, modified_at, content."""
    return read_declared(spark, path, WORKBOOK_FILE_SCHEMA, verify)


def scan_transactions(lines: DataFrame) -> DataFrame:
    """The eight ledger columns of the line feed, values and nulls unchanged."""
    return lines.select(*LEDGER_COLUMNS)
