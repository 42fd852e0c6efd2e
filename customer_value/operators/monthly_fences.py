"""Outlier fences kept current month by month, without reading earlier lines again.

For each month and column, a table keeps the values at ``POINTS`` evenly spaced
ranks, each standing for an equal part of the month's lines. The fences after a
month come from the points of all months up to it. A month adds at most
``1/POINTS`` of its own lines to the error of a rank, so the error stays below
that share of all lines, however many months there are.

A month's points and fences are written together, once: later months never
change them, and a month that is already there is passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from customer_value.operators.cleaning import clean_transactions
from customer_value.operators.outliers import CAPPED_COLUMNS, FENCE_WIDTH, LOWER_PROB, UPPER_PROB
from customer_value.session import path_exists, reliable_checkpoint

POINTS = 4000
POINT_ACCURACY = 100_000
FENCE_COLUMNS = ["month", "column", "lines", "q01", "q99", "lower", "upper"]


class MonthOutOfOrder(ValueError):
    """Lines of a month arrived after the fences of a later month were settled."""


def month_points(lines: DataFrame) -> DataFrame:
    """``month, column, month_lines, points`` of the cleaned lines, by the calendar month in which they were received."""
    ranks = [(i + 0.5) / POINTS for i in range(POINTS)]
    received = F.trunc(F.col("received_at").cast("date"), "month").alias("month")
    points = clean_transactions(lines).groupBy(received).agg(
        F.count("*").alias("month_lines"), *[F.percentile_approx(c, ranks, POINT_ACCURACY).alias(c) for c in CAPPED_COLUMNS]
    )
    by_column = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("points")) for c in CAPPED_COLUMNS]))
    return points.select("month", "month_lines", by_column).select("month", "column", "month_lines", "points")


def interpolated(probability: float) -> Column:
    """The quantile of a group of points with ``value``, ``up_to`` (lines up to that value) and ``lines`` (all)."""
    place = F.lit(probability) * (F.col("lines") - 1)

    def in_order(rank: Column) -> Column:
        return F.min(F.when(F.col("up_to") >= rank + 0.5, F.col("value")))

    low, high = in_order(F.floor(place)), in_order(F.least(F.floor(place) + 1, F.col("lines") - 1))
    return low + F.max(place - F.floor(place)) * (high - low)


def fences_after(months: DataFrame, points: DataFrame) -> DataFrame:
    """The fences as they stand after each of the ``months``, from the points of all months up to it."""
    earlier = points.select(F.col("month").alias("earlier"), "column", "month_lines", "points")
    counted = months.select("month").distinct().join(earlier, F.col("earlier") <= F.col("month"))
    totals = counted.groupBy("month", "column").agg(F.sum("month_lines").alias("lines"))
    values = (
        counted.select("month", "column", (F.col("month_lines") / POINTS).alias("weight"), F.explode("points").alias("value"))
        .groupBy("month", "column", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    up_to = F.sum("weight").over(Window.partitionBy("month", "column").orderBy("value"))
    quantiles = (
        values.withColumn("up_to", up_to)
        .join(totals, ["month", "column"])
        .groupBy("month", "column", "lines")
        .agg(interpolated(LOWER_PROB).alias("q01"), interpolated(UPPER_PROB).alias("q99"))
    )
    spread = F.lit(FENCE_WIDTH) * (F.col("q99") - F.col("q01"))
    return quantiles.withColumns({"lower": F.col("q01") - spread, "upper": F.col("q99") + spread})


def add_months(lines: DataFrame, path: str) -> None:
    """Take the months of newly received ``lines`` into the fences table at ``path``.

    Each month comes once and whole; several may come together. Months that are
    in the table are passed over, so repeating a call changes nothing. Raises
    ``MonthOutOfOrder`` for a new month before the latest one.
    """
    spark = lines.sparkSession
    new = month_points(lines)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select("month", "column", "month_lines", "points")
        new = reliable_checkpoint(new.join(stored.select("month").distinct(), "month", "left_anti"))
        latest, first = stored.agg(F.max("month")).first()[0], new.agg(F.min("month")).first()[0]
        if first is None:
            return
        if latest is not None and first < latest:
            raise MonthOutOfOrder(f"lines received in {first:%Y-%m} come after the fences of {latest:%Y-%m}")
        points = stored.unionByName(new)
    else:
        points = new = reliable_checkpoint(new)
    fences = fences_after(new, points)
    new.join(fences, ["month", "column"]).coalesce(1).write.mode("append").parquet(path)  # two rows a month


def read_fences(spark: SparkSession, path: str) -> DataFrame:
    """``month, column, lines, q01, q99, lower, upper``: the fences as they stood after each month."""
    return spark.read.parquet(path).select(*FENCE_COLUMNS)
