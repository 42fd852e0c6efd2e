"""Customers by the month of their first purchase: what each cohort is worth and how it stays.

Lines add up per customer and invoice month first, so a customer with very many
lines is spread over tasks; everything else works on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from customer_value.operators.summary import MIN_FREQUENCY, prepared_lines
from customer_value.plans.inputs import invoice_lines


def month_of(moment: Column) -> Column:
    """The first day of a moment's calendar month."""
    return F.trunc(moment.cast("date"), "month")


def monthly_customers(priced: DataFrame) -> DataFrame:
    """``customer_id, cohort_month, month, new_invoices, revenue``: a row for each month in which a customer bought.

    ``priced`` holds cleaned, capped lines with ``total_price``. An invoice is
    new in the first month in which it appears.
    """
    invoice_months = priced.groupBy("customer_id", "invoice", month_of(F.col("invoice_ts")).alias("month")).agg(
        F.sum("total_price").alias("revenue")
    )
    first_seen = F.min("month").over(Window.partitionBy("customer_id", "invoice"))
    months = (
        invoice_months.withColumn("is_new", F.col("month") == first_seen)
        .groupBy("customer_id", "month")
        .agg(F.count_if("is_new").alias("new_invoices"), F.sum("revenue").alias("revenue"))
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))  # a row for each month: never many per customer
    return months.withColumn("cohort_month", cohort)


def customer_cohorts(priced: DataFrame) -> DataFrame:
    """``cohort_month, customers, repeat_customers, revenue, repeat_revenue`` for each month with new customers.

    Revenue is all that the cohort's customers ever spent; repeat customers have
    two or more invoices, their first included, in the whole history.
    """
    customers = monthly_customers(priced).groupBy("cohort_month", "customer_id").agg(
        F.sum("new_invoices").alias("invoices"), F.sum("revenue").alias("revenue")
    )
    repeat = F.col("invoices") >= MIN_FREQUENCY
    return customers.groupBy("cohort_month").agg(
        F.count("*").alias("customers"),
        F.count_if(repeat).alias("repeat_customers"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(repeat, F.col("revenue"))), F.lit(0.0)).alias("repeat_revenue"),
    )


def cohort_retention(priced: DataFrame) -> DataFrame:
    """How many customers of each cohort buy again in each later calendar month, and for how much.

    One row per ``cohort_month`` and ``months_since`` in which at least one of
    its customers bought. All customers of a cohort bought in its month 0, so
    that row's count is the cohort's size.
    """
    years, months = (part(F.col("month")) - part(F.col("cohort_month")) for part in (F.year, F.month))
    active = monthly_customers(priced).groupBy("cohort_month", (12 * years + months).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "revenue",
    )


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohorts(prepared_lines(invoice_lines(spark, folder)))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(prepared_lines(invoice_lines(spark, folder)))
