"""Revenue by what was known of the customer: the sales channel at the time, and the value segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from customer_value.operators.accounts import normalised_channel
from customer_value.operators.purchase_model import DEFAULT_PURCHASE_PARAMS, PurchaseParams
from customer_value.operators.spend_model import DEFAULT_SPEND_PARAMS, SpendParams
from customer_value.operators.summary import DEFAULT_AS_OF, prepared_lines
from customer_value.plans.cohorts import month_of
from customer_value.plans.inputs import account_updates, invoice_lines
from customer_value.plans.scoring import score_with_parameters
from customer_value.session import reliable_checkpoint


def channel_periods(updates: DataFrame) -> DataFrame:
    """``customer_id, channel, since, until``: the channel on each account from one change to the next.

    Of changes made at the same moment the first channel in alphabetical order
    counts, and null only if all are null. Case and outer spaces don't matter.
    """
    named = updates.select("customer_id", "updated_at", normalised_channel(F.col("channel")).alias("channel"))
    changes = named.groupBy("customer_id", "updated_at").agg(F.min("channel").alias("channel"))
    next_change = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at"))
    return changes.select("customer_id", "channel", F.col("updated_at").alias("since"), next_change.alias("until"))


def revenue_by_channel(priced: DataFrame, updates: DataFrame) -> DataFrame:
    """``month, channel, customers, invoices, revenue`` by the channel on the account when a line was sold.

    The channel is null for sales before the account's first entry and where
    the entry names none. Lines add up per customer, invoice and time before
    they meet the accounts, so large customers don't weigh on the join.
    """
    sales = priced.groupBy("customer_id", "invoice", "invoice_ts").agg(F.sum("total_price").alias("revenue"))
    periods = channel_periods(updates).withColumnRenamed("customer_id", "account")
    at_the_time = (
        (F.col("customer_id") == F.col("account"))
        & (F.col("since") <= F.col("invoice_ts"))
        & (F.col("until").isNull() | (F.col("invoice_ts") < F.col("until")))
    )
    return sales.join(periods, at_the_time, "left").groupBy(month_of(F.col("invoice_ts")).alias("month"), "channel").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        F.sum("revenue").alias("revenue"),
    )


def segment_products(priced: DataFrame, scores: DataFrame) -> DataFrame:
    """What each value segment buys: ``segment, stock_code, description, customers, revenue, share, lift``.

    ``share`` is a product's part of the segment's revenue; ``lift`` compares it
    with the product's part of all scored customers' revenue.
    """
    bought = priced.groupBy("customer_id", "stock_code").agg(F.min("description").alias("description"), F.sum("total_price").alias("revenue"))
    products = reliable_checkpoint(
        bought.join(scores.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "stock_code")
        .agg(F.min("description").alias("description"), F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    segments = products.groupBy("segment").agg(F.sum("revenue").alias("in_segment"))
    everywhere = products.groupBy("stock_code").agg(F.sum("revenue").alias("of_product"))
    everything = products.agg(F.sum("revenue")).first()[0] or 0.0
    share = F.col("revenue") / F.col("in_segment")
    return products.join(segments, "segment").join(everywhere, "stock_code").select(
        "segment", "stock_code", "description", "customers", "revenue",
        share.alias("share"), (share / (F.col("of_product") / F.lit(everything))).alias("lift"),
    )


def revenue_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_channel(prepared_lines(invoice_lines(spark, folder)), account_updates(spark, folder))


def segment_products_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    lines = invoice_lines(spark, folder)
    return segment_products(prepared_lines(lines), score_with_parameters(lines, purchase, spend, as_of, months))
