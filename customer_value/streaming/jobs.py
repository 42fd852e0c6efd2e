"""Structured Streaming jobs over the invoice-line feed.

The feed is a folder of Parquet files that arrive in received_at order.
Every job reads it with ``readStream`` and the declared schema and handles
each micro-batch in ``foreachBatch`` with ordinary DataFrame operations; the
stream checkpoint records progress, so a stopped job restarts where it left
off.

* :func:`stream_invoice_feed` merges each batch into a ledger table without
  copies (compared with the ledger months the batch touches), so a replayed
  batch adds nothing.
* :func:`stream_customer_summary` and :func:`stream_daily_revenue` add up each
  batch by itself and store these subtotals in a folder named for the batch.
  Counts, sums, minima and maxima of batches combine in any order, so no batch
  reads or rewrites what earlier ones stored, and a replayed batch replaces its
  own folder. Results are read from all subtotals.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from customer_value.operators.cleaning import clean_transactions, is_clean
from customer_value.operators.ingest import merge_invoice_batch, read_ledger
from customer_value.operators.outliers import clamp, outlier_fences
from customer_value.operators.summary import DEFAULT_AS_OF, summary_from_history
from customer_value.sources.ledger import INVOICE_LINE_SCHEMA

LATE_ALLOWANCE = dt.timedelta(days=7)


def read_feed(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The line feed as a stream, ``files_per_batch`` files per micro-batch, oldest first."""
    return (
        spark.readStream.schema(INVOICE_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Ledger -----------------------------------------------------------------


def stream_invoice_feed(
    spark: SparkSession, source: str, ledger: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Append each micro-batch's new lines to the ledger table at ``ledger``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_invoice_batch(batch, ledger)

    return _run(read_feed(spark, source, files_per_batch), handle, checkpoint, available_now)


def read_streamed_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return read_ledger(spark, ledger)


# Subtotals of batches ------------------------------------------------------


def _store_subtotals(subtotals: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's subtotals to its own folder, in place of those of an interrupted attempt."""
    subtotals.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


# Customer summary --------------------------------------------------------

PURCHASE_SUBTOTALS = (
    "customer_id long, invoice string, quantity double, price double, n long, first_ts timestamp_ntz, last_ts timestamp_ntz"
)
SUMMARY_SCHEMA = "customer_id long, recency double, tenure double, frequency long, monetary double"


def purchase_subtotals(lines: DataFrame) -> DataFrame:
    """Clean lines counted by customer, invoice, quantity and price."""
    return clean_transactions(lines).groupBy("customer_id", "invoice", "quantity", "price").agg(
        F.count("*").alias("n"), F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts")
    )


def summary_from_subtotals(subtotals: DataFrame, as_of) -> DataFrame:
    """The repeat-customer summary of all lines that the subtotals count, fences included.

    Fences are exact weighted quantiles; spend applies them to each quantity
    and price, however many lines have them.
    """
    fences = outlier_fences(subtotals, weight="n")
    spend = F.col("n") * clamp("quantity", fences["quantity"]) * clamp("price", fences["price"])
    invoices = subtotals.groupBy("customer_id", "invoice").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum(spend).alias("spend")
    )
    history = invoices.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("*").alias("frequency"),
        F.sum("spend").alias("total_spend"),
    )
    return summary_from_history(history, as_of)


def stream_customer_summary(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    as_of=DEFAULT_AS_OF,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep the summary table under ``root`` current as lines arrive, late ones included.

    Each batch stores its subtotals, and then the summary of all subtotals: one
    row per repeat customer. Any line can move the fences and with them every
    customer's spend, so the summary is worked out anew.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        subtotals = os.path.join(root, "purchases")
        _store_subtotals(purchase_subtotals(batch), subtotals, batch_id)
        so_far = spark.read.schema(PURCHASE_SUBTOTALS).parquet(subtotals)
        summary = spark.createDataFrame([], SUMMARY_SCHEMA) if so_far.isEmpty() else summary_from_subtotals(so_far, as_of)
        _store_subtotals(summary, os.path.join(root, "summary"), batch_id)

    return _run(read_feed(spark, source, files_per_batch), handle, checkpoint, available_now)


def read_streamed_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary as the latest batch left it."""
    summaries = spark.read.schema(f"{SUMMARY_SCHEMA}, batch long").parquet(os.path.join(root, "summary"))
    latest = summaries.select("batch").agg(F.max("batch")).first()[0]
    return summaries.where(F.col("batch") == latest).drop("batch")


# Daily revenue -----------------------------------------------------------

ARRIVAL_SUBTOTALS = "received_at timestamp_ntz, invoice_ts timestamp_ntz, invoice string, lines long, revenue double"


def arrival_subtotals(lines: DataFrame) -> DataFrame:
    """Clean lines and their revenue by receive time, invoice time and invoice.

    Groups without a clean line stay, as their invoice time counts in
    :func:`without_late`.
    """
    kept = is_clean()
    return lines.groupBy("received_at", "invoice_ts", "invoice").agg(
        F.count_if(kept).alias("lines"), F.sum(F.when(kept, F.col("quantity") * F.col("price"))).alias("revenue")
    )


def without_late(arrivals: DataFrame, allowance: dt.timedelta = LATE_ALLOWANCE) -> DataFrame:
    """Drop what has an invoice time more than ``allowance`` before the greatest one received strictly earlier.

    The running maximum needs one row per receive time. It is taken within each
    hour and combined with the maxima of earlier hours, so no window spans more
    than an hour of arrivals or one row per hour.
    """
    times = arrivals.groupBy("received_at").agg(F.max("invoice_ts").alias("greatest")).withColumn("hour", F.date_trunc("hour", "received_at"))
    in_hour = Window.partitionBy("hour").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("hour").agg(F.max("greatest").alias("greatest")).select("hour", F.max("greatest").over(earlier_hours).alias("before"))
    seen = (
        times.withColumn("within", F.max("greatest").over(in_hour))
        .join(hours, "hour")
        .select("received_at", F.greatest("before", "within").alias("seen"))
    )
    late = F.coalesce(F.col("invoice_ts") < F.col("seen") - F.lit(allowance), F.lit(False))
    return arrivals.join(seen, "received_at").where(~late).drop("seen")


def stream_daily_revenue(
    spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Store each batch's subtotals by arrival under ``root``; see :func:`read_daily_revenue`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_subtotals(arrival_subtotals(batch), root, batch_id)

    return _run(read_feed(spark, source, files_per_batch), handle, checkpoint, available_now)


def read_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines, invoices and revenue of the clean lines so far that were not late."""
    arrivals = without_late(spark.read.schema(ARRIVAL_SUBTOTALS).parquet(root)).where("lines > 0")
    invoices = arrivals.groupBy(F.to_date("invoice_ts").alias("day"), "invoice").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return invoices.groupBy("day").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("invoices"), F.sum("revenue").alias("revenue")
    )


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_paths(root: str) -> dict[str, str]:
    return {k: os.path.join(root, k) for k in ("ledger", "state", "checkpoint")}
