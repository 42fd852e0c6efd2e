"""Out-of-sample checks of the purchase and spend models.

History before a cutoff gives a calibration summary (cleaning, fences and
capping on those lines alone); the purchases each customer makes between the
cutoff and the analysis date are the holdout.  The purchase model is fitted
on the calibration rows and its forecast over the holdout weeks compared
with what happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from customer_value.functions.time import as_timestamp, elapsed_days, epoch_micros, ts_literal
from customer_value.operators.cleaning import clean_transactions
from customer_value.operators.purchase_model import (
    expected_purchases,
    fit_purchase_model,
    with_expected_purchases,
)
from customer_value.operators.outliers import cap_outliers, outlier_fences
from customer_value.operators.spend_model import expected_spend, fit_spend_model
from customer_value.operators.summary import (
    DEFAULT_AS_OF,
    SUMMARY_COLUMNS,
    customer_history,
    customer_summary,
    line_total,
    summary_from_history,
)
from customer_value.operators.value import MONTHLY_DISCOUNT_RATE, WEEKS_PER_MONTH
from customer_value.plans.inputs import invoice_lines
from customer_value.plans.scoring import scores_at, warn_if_unconverged
from customer_value.session import reliable_checkpoint, work_path

DEFAULT_CUTOFF = dt.datetime(2011, 6, 1)
WEEK = dt.timedelta(weeks=1)


def holdout_weeks(cutoff, as_of) -> float:
    days = (as_timestamp(as_of) - as_timestamp(cutoff)) // dt.timedelta(days=1)
    return days / 7.0


def calibration_holdout_split(lines: DataFrame, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calibration summary at ``cutoff`` with each customer's holdout purchase count.

    Both sides aggregate by customer_id, so the left join meets two inputs
    already hash-partitioned on its key.
    """
    before = lines.where(F.col("invoice_ts") < ts_literal(cutoff))
    calibration = customer_summary(before, cutoff)
    after = clean_transactions(lines).where(
        (F.col("invoice_ts") >= ts_literal(cutoff)) & (F.col("invoice_ts") < ts_literal(as_of))
    )
    per_invoice = after.groupBy("customer_id", "invoice").agg(F.lit(1).alias("one"))
    holdout = per_invoice.groupBy("customer_id").agg(F.count("*").alias("holdout_purchases"))
    return calibration.join(holdout, "customer_id", "left").select(
        *SUMMARY_COLUMNS,
        F.lit(holdout_weeks(cutoff, as_of)).alias("holdout_weeks"),
        F.coalesce(F.col("holdout_purchases"), F.lit(0)).cast("bigint").alias("holdout_purchases"),
    )


def holdout_purchase_check(
    lines: DataFrame, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, penalty: float = 0.001
) -> DataFrame:
    """Per calibration customer: forecast purchases over the holdout weeks and actual ones."""
    split = reliable_checkpoint(calibration_holdout_split(lines, cutoff, as_of))
    fit = fit_purchase_model(split.select(*SUMMARY_COLUMNS), penalty)
    warn_if_unconverged(purchase=fit)
    weeks = holdout_weeks(cutoff, as_of)
    predicted = expected_purchases(F.col("frequency"), F.col("recency"), F.col("tenure"), weeks, fit.params)
    return split.select(
        "customer_id",
        "frequency",
        predicted.alias("predicted"),
        F.col("holdout_purchases").alias("actual"),
    )


def weekly_forecast_backtest(
    lines: DataFrame, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, penalty: float = 0.001
) -> DataFrame:
    """``week, week_end, predicted, actual``: running totals of purchases by the calibration customers after the cutoff.

    The purchase model is fitted once, on the history before ``cutoff``. Every
    customer then gets a row for each week, whose forecasts are added up in the
    same pass; the model's expression stands in the plan once, however many
    weeks there are. An actual purchase counts from the week in which its
    invoice first appears. Weeks without purchases keep their row.
    """
    weeks = int(holdout_weeks(cutoff, as_of))
    spark = lines.sparkSession
    calibration = reliable_checkpoint(customer_summary(lines.where(F.col("invoice_ts") < ts_literal(cutoff)), cutoff))
    fit = fit_purchase_model(calibration, penalty)
    warn_if_unconverged(purchase=fit)
    each_week = F.explode(F.sequence(F.lit(1), F.lit(weeks))) if weeks > 0 else F.explode(F.array().cast("array<int>"))
    ahead = calibration.select("frequency", "recency", "tenure", each_week.alias("week"))
    forecasts = with_expected_purchases(ahead, {"expected": F.col("week").cast("double")}, fit.params, max_t=weeks)
    predicted = forecasts.groupBy("week").agg(F.sum("expected").alias("predicted"))

    after = clean_transactions(lines).where(
        (F.col("invoice_ts") >= ts_literal(cutoff)) & (F.col("invoice_ts") < ts_literal(as_timestamp(cutoff) + weeks * WEEK))
    )
    invoices = after.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("first_ts"))
    known = invoices.join(calibration.select("customer_id"), "customer_id", "left_semi")
    week = F.floor(elapsed_days(ts_literal(cutoff), F.col("first_ts")) / 7).cast("int") + 1
    made = known.groupBy(week.alias("week")).agg(F.count("*").alias("made"))
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)  # one row per week of the calendar
    return (
        predicted.join(made, "week", "left")
        .withColumn("actual", F.coalesce(F.sum("made").over(so_far), F.lit(0)))
        .select("week", (ts_literal(cutoff) + F.make_dt_interval(7 * F.col("week"))).alias("week_end"), "predicted", "actual")
    )


def holdout_error_summary(checks: DataFrame) -> DataFrame:
    diff = F.col("predicted") - F.col("actual")
    return checks.agg(
        F.count("*").alias("customers"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("bigint").alias("actual_total"),
        F.sum("predicted").alias("predicted_total"),
        F.avg(F.abs(diff)).alias("mean_absolute_error"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )


def holdout_spend_check(
    lines: DataFrame, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, penalty: float = 0.01
) -> DataFrame:
    """Expected spend per purchase against each customer's mean order value after the cutoff.

    The spend model is fitted on the history before ``cutoff``. Later lines are
    capped at the fences of that history, so both sides measure the same thing.
    Customers without a purchase in the holdout are left out.
    """
    before = clean_transactions(lines.where(F.col("invoice_ts") < ts_literal(cutoff)))
    fences = outlier_fences(before)
    calibration = reliable_checkpoint(
        summary_from_history(customer_history(line_total(cap_outliers(before, fences))), cutoff)
    )
    fit = fit_spend_model(calibration, penalty)
    warn_if_unconverged(spend=fit)
    after = clean_transactions(lines).where(
        (F.col("invoice_ts") >= ts_literal(cutoff)) & (F.col("invoice_ts") < ts_literal(as_of))
    )
    orders = customer_history(line_total(cap_outliers(after, fences)))
    actual = orders.select(
        "customer_id",
        F.col("frequency").alias("holdout_purchases"),
        (F.col("total_spend") / F.col("frequency")).alias("actual"),
    )
    predicted = expected_spend(F.col("frequency"), F.col("monetary"), fit.params)
    return calibration.select("customer_id", "frequency", "monetary", predicted.alias("predicted")).join(actual, "customer_id")


def lifetime_value_backtest(lines: DataFrame, cutoff=DEFAULT_CUTOFF, months: int = 6) -> DataFrame:
    """``customer_id, segment, clv, actual``: lifetime values at the cutoff against the revenue that followed.

    Customers are scored from the lines before ``cutoff`` alone. ``actual`` is
    what they spent in the same ``months`` after it, capped at the fences of the
    earlier lines and discounted month by month as the lifetime value is.
    """
    scores = scores_at(lines, cutoff, months).select("customer_id", "segment", "clv")
    fences = outlier_fences(clean_transactions(lines.where(F.col("invoice_ts") < ts_literal(cutoff))))
    micros_per_month = round(WEEKS_PER_MONTH * WEEK / dt.timedelta(microseconds=1))
    month = F.floor((epoch_micros(F.col("invoice_ts")) - epoch_micros(ts_literal(cutoff))) / micros_per_month) + 1
    after = clean_transactions(lines).where(F.col("invoice_ts") >= ts_literal(cutoff)).withColumn("month", month)
    priced = line_total(cap_outliers(after.where(F.col("month") <= months), fences))
    discounted = F.col("total_price") / F.pow(F.lit(1.0 + MONTHLY_DISCOUNT_RATE), F.col("month"))
    spent = priced.groupBy("customer_id").agg(F.sum(discounted).alias("actual"))
    return scores.join(spent, "customer_id", "left").fillna({"actual": 0.0})


def lifetime_value_backtest_job(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, months: int = 6, output: str | None = None
) -> DataFrame:
    """Write each customer's row and the totals per segment under ``output``; returns the customers.

    ``output`` is by default a new folder under the session's checkpoint folder.
    """
    output = output or work_path(spark, "value-backtest")
    lifetime_value_backtest(invoice_lines(spark, folder), cutoff, months).write.parquet(f"{output}/customers")
    customers = spark.read.parquet(f"{output}/customers")
    totals = customers.groupBy("segment").agg(F.count("*").alias("customers"), F.sum("clv").alias("clv"), F.sum("actual").alias("actual"))
    totals.coalesce(1).write.parquet(f"{output}/segments")  # four rows at most
    return customers


def calibration_holdout_split_job(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return calibration_holdout_split(invoice_lines(spark, folder), cutoff, as_of)


def holdout_purchase_check_job(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return holdout_purchase_check(invoice_lines(spark, folder), cutoff, as_of)


def weekly_forecast_backtest_job(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return weekly_forecast_backtest(invoice_lines(spark, folder), cutoff, as_of)


def holdout_error_summary_job(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return holdout_error_summary(holdout_purchase_check(invoice_lines(spark, folder), cutoff, as_of))


def holdout_spend_check_job(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return holdout_spend_check(invoice_lines(spark, folder), cutoff, as_of)
