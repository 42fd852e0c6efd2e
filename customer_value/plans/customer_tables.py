"""Customer tables stored for repeated joins: equal buckets of customer_id in every table.

Spark joins two such tables bucket by bucket, without moving a row, so the work
of dealing rows out by customer is done once, at writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from customer_value.session import work_path


def new_table_name(name: str) -> str:
    """A table name that no other run uses."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def write_by_customer(table: DataFrame, name: str, path: str | None = None, buckets: int | None = None) -> None:
    """Store ``table`` under ``name`` in buckets of customer_id; fails if the name is taken.

    Tables to be joined need the same number of ``buckets``, by default the
    session's number of shuffle partitions. Files go to ``path``, by default a
    new folder under the session's checkpoint folder.
    """
    spark = table.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = table.repartition(buckets, "customer_id")  # one file per bucket
    writer = dealt.write.bucketBy(buckets, "customer_id").sortBy("customer_id")
    writer.option("path", path or work_path(spark, name)).saveAsTable(name)


def attach_scores(summary: DataFrame, values: DataFrame) -> DataFrame:
    """The summary with each customer's stored ``clv``, null for customers without one."""
    return summary.join(values.select("customer_id", "clv"), "customer_id", "left")
