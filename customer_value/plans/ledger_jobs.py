"""Jobs over the raw line feed: scanning, cleaning, quarantine, quantiles and profiles.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame; reading, filtering and projection stay lazy so Catalyst
pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.functions.time import elapsed_days, ts_literal
from customer_value.operators import cleaning, profiling
from customer_value.operators.outliers import (
    CAPPED_COLUMNS,
    approx_outlier_fences,
    cap_outliers,
    clamp,
    fences_frame,
    outlier_fences,
)
from customer_value.operators.quantiles import approx_quantiles, exact_quantiles, quantile_frame
from customer_value.operators.summary import DEFAULT_AS_OF, line_total
from customer_value.plans.inputs import invoice_lines
from customer_value.session import reliable_checkpoint, work_path
from customer_value.sources.ledger import scan_transactions

QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
PROFILE_PROBS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
NUMERIC_LEDGER = ("quantity", "price", "customer_id")


def scan_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight ledger columns, read with the declared schema."""
    return scan_transactions(invoice_lines(spark, folder))


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete(invoice_lines(spark, folder))


def drop_cancelled_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_cancelled(invoice_lines(spark, folder))


def positive_quantity_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.positive_quantity(invoice_lines(spark, folder))


def positive_price_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.positive_price(invoice_lines(spark, folder))


def clean_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions(invoice_lines(spark, folder))


def quarantine_invalid_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with their first broken rule, written as a table beside the clean ones."""
    _, quarantined = cleaning.write_clean_and_quarantine(
        invoice_lines(spark, folder), work_path(spark, "lines-by-outcome")
    )
    return quarantined


def cleaning_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = invoice_lines(spark, folder)
    fences = outlier_fences(cleaning.clean_transactions(lines))
    return cleaning.cleaning_counts(lines, fences)


def exact_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaning.clean_transactions(invoice_lines(spark, folder))
    return quantile_frame(spark, exact_quantiles(clean, ["quantity", "price"], QUANTILE_PROBS), QUANTILE_PROBS)


def outlier_fences_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaning.clean_transactions(invoice_lines(spark, folder))
    return fences_frame(spark, outlier_fences(clean))


def approx_outlier_fences_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaning.clean_transactions(invoice_lines(spark, folder))
    return fences_frame(spark, approx_outlier_fences(clean))


def cap_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaning.clean_transactions(invoice_lines(spark, folder))
    return cap_outliers(clean, outlier_fences(clean))


def line_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_total(cap_outliers_job(spark, folder))


def elapsed_days_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    clean = cleaning.clean_transactions(invoice_lines(spark, folder))
    return clean.withColumn("days_to_as_of", elapsed_days(F.col("invoice_ts"), ts_literal(as_of)))


def profile_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile(invoice_lines(spark, folder), list(NUMERIC_LEDGER))


def profile_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.percentiles(invoice_lines(spark, folder), list(NUMERIC_LEDGER), PROFILE_PROBS)


def approx_profile_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    q = approx_quantiles(invoice_lines(spark, folder), list(NUMERIC_LEDGER), PROFILE_PROBS)
    return quantile_frame(spark, q, PROFILE_PROBS)


def null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(invoice_lines(spark, folder))


# Steps of the cleaning-step profile: each keeps the rows of the one before.
PROFILE_STEPS = ("raw", "complete", "not_cancelled", "positive", "capped")


def cleaning_step_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and price profiled after each cleaning step, all steps from one count of values.

    Each line is tagged with how far it gets through the filters, and equal
    values that get equally far are counted once. A step's profile takes the
    values that reach it, so fences and profiles read this small table instead
    of the lines.
    """
    values = reliable_checkpoint(value_counts_by_step(invoice_lines(spark, folder)))
    reached = lambda column, least: F.when((F.col("column") == column) & (F.col("passed") >= least), F.col("value"))
    fences = outlier_fences(values, {c: reached(c, 4) for c in CAPPED_COLUMNS}, weight="n")
    thresholds = {"raw": 0, "complete": 1, "not_cancelled": 2, "positive": 4, "capped": 4}
    named = {}
    for step in PROFILE_STEPS:
        for column in CAPPED_COLUMNS:
            value = reached(column, thresholds[step])
            named[f"{step}|{column}"] = clamp(value, fences[column]) if step == "capped" else value
    prof = profiling.profile(values, named, key="name", weight="n")
    parts = F.split(F.col("name"), r"\|")
    return prof.select(
        parts.getItem(0).alias("step"),
        parts.getItem(1).alias("column"),
        *profiling.PROFILE_FIELDS,
    )


def value_counts_by_step(lines: DataFrame) -> DataFrame:
    """(column, value, passed, n): lines by quantity and by price, and by how many filters they pass."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CAPPED_COLUMNS]))
    counted = lines.select(cleaning.steps_passed().alias("passed"), pairs.alias("pair")).select("pair.*", "passed")
    return counted.where(F.col("value").isNotNull()).groupBy("column", "value", "passed").agg(F.count("*").alias("n"))
