"""Loading the line feed into a ledger table without copies of lines.

A copy is a row equal to another in every column except received_at, null
equal to null: a redelivery, or an exact repeat.  The ledger keeps one row
per copy group with the earliest received_at.  Two lines of one invoice that
carry the same product differ in line_no, so both stay.

The ledger table is partitioned by invoice month.  Copies always share their
invoice time, so merging a batch only reads the ledger months the batch
touches (partition pruning), whatever the ledger's size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.session import path_exists
from customer_value.sources.ledger import INVOICE_LINE_SCHEMA, LINE_COLUMNS

LINE_KEY = [c for c in LINE_COLUMNS if c != "received_at"]
MONTH = "invoice_month"
LOG = logging.getLogger(__name__)


@dataclass
class IngestReport:
    rows_read: int
    rows_written: int

    @property
    def copies_dropped(self) -> int:
        return self.rows_read - self.rows_written


def drop_copies(lines: DataFrame) -> DataFrame:
    """One row per group of lines equal except received_at, with the earliest received_at.

    A grouped aggregate: copies combine map-side, and the grouping key
    includes the invoice and line number, so no single key is hot.
    """
    return lines.groupBy(*LINE_KEY).agg(F.min("received_at").alias("received_at")).select(*LINE_COLUMNS)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.col("invoice_ts"), "yyyy-MM"))


def _by_time(lines: DataFrame) -> DataFrame:
    """Lines dealt out by ranges of invoice time.

    Copies meet in one task, which :func:`drop_copies` then needs no further
    shuffle for; and a task writes few months, while a large month has
    several tasks.
    """
    return lines.repartitionByRange("invoice_ts", "invoice", "line_no")


LEDGER_TABLE_SCHEMA = T.StructType([*INVOICE_LINE_SCHEMA.fields, T.StructField(MONTH, T.StringType())])


def _stored(spark, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_TABLE_SCHEMA).parquet(path)


def read_ledger(spark, path: str) -> DataFrame:
    """The ledger table's ten line columns."""
    return _stored(spark, path).select(*LINE_COLUMNS)


def ingest_invoice_feed(lines: DataFrame, path: str) -> tuple[DataFrame, IngestReport]:
    """Write the feed without copies as a new ledger table at ``path``.

    Returns a reader over the table and counts of rows read and written.
    """
    read, written = Observation(), Observation()
    # Counted after the shuffle, as finding the ranges reads the lines once more.
    arrived = _by_time(lines).observe(read, F.count(F.lit(1)).alias("n"))
    fresh = drop_copies(arrived).observe(written, F.count(F.lit(1)).alias("n"))
    _with_month(fresh).write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    report = IngestReport(read.get["n"], written.get["n"])
    LOG.warning("ledger %s: %d rows read, %d copies dropped", path, report.rows_read, report.copies_dropped)
    return read_ledger(lines.sparkSession, path), report


def lines_not_held(batch: DataFrame, held: DataFrame) -> DataFrame:
    """Lines of ``batch`` without copies and without those that ``held`` has, in one shuffle of both."""
    lines = batch.select(*LINE_COLUMNS, F.lit(False).alias("held")).union(held.select(*LINE_COLUMNS, F.lit(True)))
    groups = _by_time(lines).groupBy(*LINE_KEY).agg(F.min("received_at").alias("received_at"), F.max("held").alias("held"))
    return groups.where(~F.col("held")).select(*LINE_COLUMNS)


def merge_invoice_batch(batch: DataFrame, path: str) -> DataFrame:
    """Append the lines of ``batch`` that the ledger at ``path`` does not hold yet.

    Copies within the batch count once, with their earliest received_at.  A
    batch line equal to a ledger line except for received_at is not added,
    so merging the same batch twice changes nothing.  Only ledger months the
    batch touches are read.
    """
    spark = batch.sparkSession
    if path_exists(spark, path):
        stored = _stored(spark, path)
        months = [r[MONTH] for r in _with_month(batch).select(MONTH).distinct().collect()]
        known_months = [m for m in months if m is not None]
        held = stored.where(F.col(MONTH).isin(known_months) | (F.col(MONTH).isNull() if None in months else F.lit(False)))
        fresh = lines_not_held(batch, held)
    else:
        fresh = drop_copies(_by_time(batch))
    _with_month(fresh).write.mode("append").partitionBy(MONTH).parquet(path)
    return read_ledger(spark, path)
