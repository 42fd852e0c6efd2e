"""Customer accounts: the latest state of each account from its change log.

The current state of an account is its change with the latest updated_at;
``changes`` counts its distinct change rows.  Both come out of one grouped
aggregate per customer (no window sort): the latest row is the maximum of a
struct led by updated_at.

Kept as tables, the change log and the current state are partitioned by a
hash bucket of customer_id.  An upsert appends the new distinct changes to
the log and rewrites only the buckets that hold changed customers (dynamic
partition overwrite); other buckets' files are not touched.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.functions.time import epoch_micros
from customer_value.session import path_exists

from customer_value.sources.ledger import ACCOUNT_UPDATE_SCHEMA

ACCOUNT_FIELDS = ["updated_at", "channel", "country", "status", "credit_limit"]
ACCOUNT_COLUMNS = ["customer_id", *ACCOUNT_FIELDS]
CURRENT_COLUMNS = [*ACCOUNT_COLUMNS, "changes"]
DEFAULT_BUCKETS = 64


def normalised_channel(c: Column) -> Column:
    """Channel with outer spaces trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(c))


def current_accounts(updates: DataFrame) -> DataFrame:
    """One row per customer: its latest change, unchanged, and its distinct-change count."""
    latest = F.max(F.struct(*[F.col(c) for c in ACCOUNT_FIELDS])).alias("latest")
    distinct_rows = updates.select(*ACCOUNT_COLUMNS).dropDuplicates()
    per_customer = distinct_rows.groupBy("customer_id").agg(latest, F.count("*").alias("changes"))
    return per_customer.select(
        "customer_id", *[F.col(f"latest.{c}").alias(c) for c in ACCOUNT_FIELDS], "changes"
    )


def current_channel(updates: DataFrame) -> DataFrame:
    """(customer_id, channel): normalised channel of each customer's latest change.

    Among changes sharing the latest updated_at the smallest normalised
    channel wins, nulls last.  The order key is a struct of (minus the
    microseconds since an epoch, channel-is-null, channel), so the choice is
    one ``min`` per customer.
    """
    micros = epoch_micros(F.col("updated_at"))
    channel = normalised_channel(F.col("channel"))
    key = F.struct((-micros).alias("order"), channel.isNull().alias("missing"), channel.alias("channel"))
    best = updates.where(F.col("updated_at").isNotNull()).groupBy("customer_id").agg(F.min(key).alias("best"))
    return best.select("customer_id", F.col("best.channel").alias("channel"))


def _bucket(customer: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(customer), F.lit(buckets)).cast("int")


def upsert_current_accounts(
    updates: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge a batch of account changes into the tables under ``table``.

    ``table``/log holds every distinct change and ``table``/current the
    current row per customer, both partitioned by customer bucket.  Changes
    already in the log are ignored, so re-running a batch changes nothing.
    Rows are dealt out by bucket before writing, so a bucket gets few files.
    Returns a reader over the current table.
    """
    spark = updates.sparkSession
    log_path = os.path.join(table, "log")
    current_path = os.path.join(table, "current")
    batch = (
        updates.select(*ACCOUNT_COLUMNS)
        .dropDuplicates()
        .withColumn("bucket", _bucket(F.col("customer_id"), buckets))
    )
    log_schema = T.StructType([*ACCOUNT_UPDATE_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
    if path_exists(spark, log_path):
        log = spark.read.schema(log_schema).parquet(log_path)
        touched = batch.select("bucket").distinct()
        known = log.join(touched, "bucket", "left_semi")
        cond = [batch[c].eqNullSafe(known[c]) for c in ["bucket", *ACCOUNT_COLUMNS]]
        fresh = batch.join(known, cond, "left_anti")
    else:
        fresh = batch
    fresh.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(log_path)

    log = spark.read.schema(log_schema).parquet(log_path)
    touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
    affected = log.where(F.col("bucket").isin(touched))
    rebuilt = current_accounts(affected).withColumn("bucket", _bucket(F.col("customer_id"), buckets))
    (
        rebuilt.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(current_path)
    )
    return spark.read.parquet(current_path).select(*CURRENT_COLUMNS)
