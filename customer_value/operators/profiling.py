"""Column profiles: counts, moments, extremes, exact quartiles and null counts.

A profile of any number of columns costs one aggregate pass for the moments
plus one distributed quantile job for the quartiles, whatever the number of
columns.  Nulls and NaN are ignored; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.operators.quantiles import exact_quantiles, named_columns

QUARTILES = (0.25, 0.5, 0.75)
PROFILE_FIELDS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _valid_value(expr: Column) -> Column:
    v = expr.cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v), v)


def _weighted_moments(df: DataFrame, values: list[Column], weight: str) -> list[tuple[Column, Column, Column]]:
    """Count, mean and standard deviation of each value; deviations are taken from means found in a first pass."""
    w = F.col(weight)
    counts = [F.coalesce(F.sum(F.when(v.isNotNull(), w)), F.lit(0)) for v in values]
    means = df.agg(*[(F.sum(v * w) / F.sum(F.when(v.isNotNull(), w))).alias(f"m{i}") for i, v in enumerate(values)]).first()
    return [
        (n, F.lit(mean).cast("double"), F.when(n > 1, F.sqrt(F.sum(w * (v - F.lit(mean)) * (v - F.lit(mean))) / (n - 1))))
        for v, n, mean in zip(values, counts, means)
    ]


def profile(
    df: DataFrame, columns: Sequence[str] | dict[str, Column], key: str = "column", weight: str | None = None
) -> DataFrame:
    """One row per column: count, mean, std (n-1), min, p25, p50, p75, max.

    ``columns`` are names or a mapping of output names to expressions.
    ``weight`` names an optional column that tells how many equal rows a row
    stands for.
    """
    named = {k: _valid_value(v) for k, v in named_columns(columns).items()}
    quart = exact_quantiles(df, named, QUARTILES, weight=weight)
    moments = _weighted_moments(df, list(named.values()), weight) if weight else [
        (F.count(expr), F.avg(expr), F.stddev_samp(expr)) for expr in named.values()
    ]
    aggs = []
    for i, (expr, (count, mean, std)) in enumerate(zip(named.values(), moments)):
        aggs += [
            count.alias(f"count_{i}"),
            mean.alias(f"mean_{i}"),
            std.alias(f"std_{i}"),
            F.min(expr).alias(f"min_{i}"),
            F.max(expr).alias(f"max_{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias(key),
                F.col(f"count_{i}").cast("bigint").alias("count"),
                F.col(f"mean_{i}").alias("mean"),
                F.col(f"std_{i}").alias("std"),
                F.col(f"min_{i}").alias("min"),
                F.lit(quart[name][0]).cast("double").alias("p25"),
                F.lit(quart[name][1]).cast("double").alias("p50"),
                F.lit(quart[name][2]).cast("double").alias("p75"),
                F.col(f"max_{i}").alias("max"),
            )
            for i, name in enumerate(named)
        ]
    )
    return stats.select(F.inline(rows))


def percentiles(
    df: DataFrame, columns: Sequence[str] | dict[str, Column], probs: Sequence[float]
) -> DataFrame:
    """(column, p, value): exact interpolated quantiles, null when a column has no values."""
    named = {k: _valid_value(v) for k, v in named_columns(columns).items()}
    q = exact_quantiles(df, named, probs)
    rows = [(c, float(p), v) for c in named for p, v in zip(probs, q[c])]
    return df.sparkSession.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("column", T.StringType()),
                T.StructField("p", T.DoubleType()),
                T.StructField("value", T.DoubleType()),
            ]
        ),
    )


def null_counts(df: DataFrame, nan_columns: Sequence[str] = ("quantity", "price")) -> DataFrame:
    """(column, nulls, rows) for every column; NaN counts as null in ``nan_columns``."""
    aggs = [F.count("*").alias("rows")]
    for i, name in enumerate(df.columns):
        c = F.col(name)
        missing = c.isNull() | F.isnan(c) if name in nan_columns else c.isNull()
        aggs.append(F.count_if(missing).alias(f"n{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col("rows").cast("bigint").alias("rows"),
            )
            for i, name in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(rows))
