"""How customers move between value segments from one analysis date to another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.functions.time import as_timestamp
from customer_value.operators.summary import DEFAULT_AS_OF
from customer_value.plans.inputs import invoice_lines
from customer_value.plans.scoring import scores_at
from customer_value.session import work_path

DEFAULT_FROM_DATE = dt.datetime(2011, 6, 1)


def segment_migration(lines: DataFrame, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """``customer_id, segment_before, segment_after, clv_before, clv_after`` of everyone scored at ``to_date``.

    The values before are null for customers who had no score then.
    """
    if as_timestamp(from_date) >= as_timestamp(to_date):
        raise ValueError("to_date must be later than from_date")
    before, after = (
        scores_at(lines, date, months).select("customer_id", F.col("segment").alias(f"segment_{when}"), F.col("clv").alias(f"clv_{when}"))
        for date, when in ((from_date, "before"), (to_date, "after"))
    )
    return after.join(before, "customer_id", "left").select("customer_id", "segment_before", "segment_after", "clv_before", "clv_after")


def migration_table(moves: DataFrame) -> DataFrame:
    """``segment_before, segment_after, customers`` for each pair of segments that occurs."""
    return moves.groupBy("segment_before", "segment_after").agg(F.count("*").alias("customers"))


def segment_migration_job(
    spark: SparkSession, folder: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_AS_OF, months: int = 3, output: str | None = None
) -> DataFrame:
    """Write each customer's move and the migration table under ``output``; returns the moves.

    ``output`` is by default a new folder under the session's checkpoint folder.
    """
    output = output or work_path(spark, "segment-migration")
    segment_migration(invoice_lines(spark, folder), from_date, to_date, months).write.parquet(f"{output}/customers")
    moves = spark.read.parquet(f"{output}/customers")
    migration_table(moves).coalesce(1).write.parquet(f"{output}/segments")  # 20 rows at most
    return moves
