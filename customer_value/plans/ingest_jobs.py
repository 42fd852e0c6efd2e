"""Jobs that load the line feed and the account log into tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.functions.time import ts_literal
from customer_value.operators.accounts import upsert_current_accounts
from customer_value.operators.ingest import ingest_invoice_feed, merge_invoice_batch
from customer_value.operators.monthly_fences import add_months, read_fences
from customer_value.plans.inputs import account_updates, invoice_lines
from customer_value.session import work_path

DEFAULT_BATCH_CUTOFF = dt.datetime(2011, 12, 1)


def ingest_invoice_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    ledger, _ = ingest_invoice_feed(invoice_lines(spark, folder), work_path(spark, "ledger"))
    return ledger


def merge_invoice_batch_job(spark: SparkSession, folder: str, cutoff=DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """Ledger of lines received before ``cutoff``, then the later lines merged in."""
    lines = invoice_lines(spark, folder)
    path = work_path(spark, "ledger")
    early = F.col("received_at") < ts_literal(cutoff)
    ingest_invoice_feed(lines.where(early), path)
    return merge_invoice_batch(lines.where(~early), path)


def current_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_current_accounts(account_updates(spark, folder), work_path(spark, "accounts"))


def monthly_outlier_fences_job(spark: SparkSession, folder: str, cutoff=DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """Fences over the months received before ``cutoff``, then with each later month's lines taken in by themselves."""
    lines, path = invoice_lines(spark, folder), work_path(spark, "monthly-fences")
    received = F.col("received_at")
    add_months(lines.where(received < ts_literal(cutoff)), path)
    last = lines.agg(F.max("received_at")).first()[0]
    start = cutoff
    while last is not None and start <= last:
        end = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        add_months(lines.where((received >= ts_literal(start)) & (received < ts_literal(end))), path)
        start = end
    return read_fences(spark, path)
