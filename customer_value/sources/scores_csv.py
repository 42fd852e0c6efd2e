"""Scored customers as CSV text: a folder of part files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.DoubleType()),
        T.StructField("tenure", T.DoubleType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("expected_purc_1_week", T.DoubleType()),
        T.StructField("expected_purc_1_month", T.DoubleType()),
        T.StructField("expected_purc_3_month", T.DoubleType()),
        T.StructField("expected_average_profit", T.DoubleType()),
        T.StructField("clv", T.DoubleType()),
        T.StructField("segment", T.StringType()),
    ]
)


def write_scores_csv(scores: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write scores as comma-separated part files with a header row.

    No row-number column is added.  ``overwrite`` replaces earlier content,
    so writing twice leaves one copy of each row.  Doubles are written with
    full round-trip precision.
    """
    cols = [f.name for f in SCORES_SCHEMA.fields]
    (
        scores.select(*cols)
        .write.mode(mode)
        .option("header", True)
        .option("sep", ",")
        .csv(path)
    )


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a scores folder back with its header and the declared types."""
    return (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("enforceSchema", False)
        .schema(SCORES_SCHEMA)
        .csv(path)
    )
