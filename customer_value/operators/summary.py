"""Per-customer purchase history: recency, tenure, frequency and spend.

The summary is one aggregation in two phases.  Lines first combine per
(customer, invoice), hashed on both keys, so the single wholesale customer
holding a tenth of all lines is spread over many tasks; the invoice rows then
combine per customer.  Frequency counts distinct invoice strings, the first
and same-day invoices included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.functions.time import as_timestamp, elapsed_days, ts_literal
from customer_value.operators.cleaning import clean_transactions
from customer_value.operators.outliers import cap_outliers, outlier_fences

DEFAULT_AS_OF = dt.datetime(2011, 12, 11)
DAYS_PER_WEEK = 7
MIN_FREQUENCY = 2
SUMMARY_COLUMNS = ["customer_id", "recency", "tenure", "frequency", "monetary"]


def line_total(capped: DataFrame) -> DataFrame:
    """Add ``total_price``: capped quantity times capped unit price."""
    return capped.withColumn("total_price", F.col("quantity") * F.col("price"))


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Clean, cap and price the lines: the input of every customer measure."""
    clean = clean_transactions(lines)
    return line_total(cap_outliers(clean, outlier_fences(clean)))


def customer_history(priced: DataFrame) -> DataFrame:
    """(customer_id, first_ts, last_ts, frequency, total_spend) for every customer.

    ``priced`` holds cleaned, capped lines with ``total_price``.
    """
    per_invoice = priced.groupBy("customer_id", "invoice").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("total_price").alias("spend"),
    )
    return per_invoice.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("*").alias("frequency"),
        F.sum("spend").alias("total_spend"),
    )


def history_measures(history: DataFrame, as_of) -> DataFrame:
    """Day counts, week counts and mean spend per invoice from a customer history."""
    as_of_col = ts_literal(as_of)
    return (
        history.withColumn("recency_days", elapsed_days(F.col("first_ts"), F.col("last_ts")))
        .withColumn("tenure_days", elapsed_days(F.col("first_ts"), as_of_col))
        .withColumn("recency", F.col("recency_days") / F.lit(float(DAYS_PER_WEEK)))
        .withColumn("tenure", F.col("tenure_days") / F.lit(float(DAYS_PER_WEEK)))
        .withColumn("monetary", F.col("total_spend") / F.col("frequency"))
    )


def repeat_only(measures: DataFrame, min_frequency: int = MIN_FREQUENCY) -> DataFrame:
    return measures.where(F.col("frequency") >= min_frequency)


def summary_from_history(history: DataFrame, as_of, min_frequency: int = MIN_FREQUENCY) -> DataFrame:
    """The model input from a customer history: one row per repeat customer."""
    return repeat_only(history_measures(history, as_of), min_frequency).select(*SUMMARY_COLUMNS)


def customer_summary(lines: DataFrame, as_of=DEFAULT_AS_OF, min_frequency: int = MIN_FREQUENCY) -> DataFrame:
    """Raw lines to the model input: recency and tenure in weeks, frequency, monetary."""
    return summary_from_history(customer_history(prepared_lines(lines)), as_of, min_frequency)


def repeat_customers(lines: DataFrame, min_frequency: int = MIN_FREQUENCY) -> DataFrame:
    """(customer_id, frequency) of customers with at least two distinct invoices after cleaning."""
    per_invoice = clean_transactions(lines).groupBy("customer_id", "invoice").agg(F.lit(1).alias("one"))
    counts = per_invoice.groupBy("customer_id").agg(F.count("*").alias("frequency"))
    return counts.where(F.col("frequency") >= min_frequency)


def latest_purchase_guard(history: DataFrame, as_of, min_frequency: int = MIN_FREQUENCY) -> int:
    """Check a customer history before scoring; returns the number of repeat customers.

    Raises when any kept line is dated after ``as_of`` (tenure would go
    negative) or when no customer has ``min_frequency`` invoices.  One
    aggregate over the history does both checks.
    """
    row = history.agg(
        F.max("last_ts").alias("last"),
        F.count_if(F.col("frequency") >= min_frequency).alias("repeat"),
    ).first()
    limit = as_timestamp(as_of)
    if row["last"] is not None and row["last"] > limit:
        raise ValueError(f"purchases dated {row['last']} fall after the analysis date {limit}")
    if not row["repeat"]:
        raise ValueError(f"no customer has {min_frequency} or more invoices")
    return int(row["repeat"])

