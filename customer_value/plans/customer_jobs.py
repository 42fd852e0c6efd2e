"""Jobs over per-customer purchase histories: the model input and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from customer_value.operators import profiling
from customer_value.operators.summary import (
    DEFAULT_AS_OF,
    SUMMARY_COLUMNS,
    customer_history,
    customer_summary,
    history_measures,
    prepared_lines,
    repeat_customers,
)
from customer_value.plans.inputs import invoice_lines
from customer_value.session import reliable_checkpoint


def _measures(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day and week counts, frequency and spend for every customer of the capped lines."""
    return history_measures(customer_history(prepared_lines(invoice_lines(spark, folder))), as_of)


def customer_recency_job(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).select("customer_id", "recency_days")


def customer_tenure_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _measures(spark, folder, as_of).select("customer_id", "tenure_days")


def customer_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).select("customer_id", "frequency")


def customer_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).select("customer_id", "total_spend")


def days_to_weeks_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _measures(spark, folder, as_of).select(
        "customer_id", "recency_days", "tenure_days", "recency", "tenure"
    )


def average_order_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).select("customer_id", "total_spend", "frequency", "monetary")


def customer_summary_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_summary(invoice_lines(spark, folder), as_of)


def repeat_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customers(invoice_lines(spark, folder))


def summary_profile_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    summary = reliable_checkpoint(customer_summary(invoice_lines(spark, folder), as_of))
    return profiling.profile(summary, ["recency", "tenure", "frequency", "monetary"])


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k merged on one
    task, so the window that numbers the rows only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_average_order_value_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    summary = customer_summary(invoice_lines(spark, folder), as_of)
    top = ranked(summary, [F.col("monetary").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", *SUMMARY_COLUMNS)


def preview_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    summary = customer_summary(invoice_lines(spark, folder), as_of)
    return summary.orderBy("customer_id").limit(n)


def formula_lifetime_value_job(spark: SparkSession, folder: str, margin: float = 1.0) -> DataFrame:
    """Frequency times average order value over the churn rate, times margin.

    The churn rate is the share of customers with a single invoice: one
    global aggregate whose scalar enters the per-customer projection.
    """
    measures = reliable_checkpoint(_measures(spark, folder).select("customer_id", "frequency", "monetary"))
    totals = measures.agg(F.count("*").alias("n"), F.count_if(F.col("frequency") == 1).alias("once")).first()
    churn = (totals["once"] / totals["n"]) if totals["n"] else None
    churn_col = F.lit(churn).cast("double")
    clv = F.when(churn_col > 0, F.col("frequency") * F.col("monetary") / churn_col * F.lit(float(margin)))
    return measures.select("customer_id", "frequency", "monetary", churn_col.alias("churn_rate"), clv.alias("clv"))
