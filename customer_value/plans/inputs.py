"""Locations of the input tables inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from customer_value.sources.ledger import (
    read_account_updates,
    read_invoice_lines,
    read_workbook_files,
    table_path,
)

INVOICE_LINES = "invoice_lines"
ACCOUNT_UPDATES = "account_updates"
WORKBOOKS = "workbooks"


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(folder, INVOICE_LINES))


def account_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_account_updates(spark, table_path(folder, ACCOUNT_UPDATES))


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_workbook_files(spark, table_path(folder, WORKBOOKS))
