"""Outlier fences and capping.

The fences of a column are ``q01 - 1.5 d`` and ``q99 + 1.5 d`` with
``d = q99 - q01``, where q01 and q99 are the exact interpolated 1st and 99th
percentiles.  Capping clamps values to the fences and keeps every row.

Fences are four scalars: they are computed once by a distributed quantile
job and enter the capping plan as literals, so capping is a narrow
projection with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators.quantiles import approx_quantiles, exact_quantiles

LOWER_PROB = 0.01
UPPER_PROB = 0.99
FENCE_WIDTH = 1.5
CAPPED_COLUMNS = ("quantity", "price")


@dataclass(frozen=True)
class Fence:
    column: str
    q01: float | None
    q99: float | None

    @property
    def spread(self) -> float | None:
        if self.q01 is None or self.q99 is None:
            return None
        return self.q99 - self.q01

    @property
    def lower(self) -> float | None:
        d = self.spread
        return None if d is None else self.q01 - FENCE_WIDTH * d

    @property
    def upper(self) -> float | None:
        d = self.spread
        return None if d is None else self.q99 + FENCE_WIDTH * d


def outlier_fences(
    lines: DataFrame, columns: Sequence[str] | dict[str, Column] = CAPPED_COLUMNS, weight: str | None = None
) -> dict[str, Fence]:
    """Exact fences of each column, all columns in one distributed quantile job."""
    q = exact_quantiles(lines, columns, [LOWER_PROB, UPPER_PROB], weight=weight)
    return {c: Fence(c, q[c][0], q[c][1]) for c in columns}


def approx_outlier_fences(
    lines: DataFrame, columns: Sequence[str] = CAPPED_COLUMNS, accuracy: int = 10_000
) -> dict[str, Fence]:
    """Fences from ``percentile_approx``: one pass, rank error at most n/accuracy."""
    q = approx_quantiles(lines, columns, [LOWER_PROB, UPPER_PROB], accuracy)
    return {c: Fence(c, q[c][0], q[c][1]) for c in columns}


def fences_frame(spark: SparkSession, fences: dict[str, Fence]) -> DataFrame:
    rows = [(f.column, f.q01, f.q99, f.lower, f.upper) for f in fences.values()]
    return spark.createDataFrame(
        rows, "column string, q01 double, q99 double, lower double, upper double"
    )


def clamp(column: str | Column, fence: Fence) -> Column:
    """``column`` clamped to the fence; null stays null."""
    c = F.col(column) if isinstance(column, str) else column
    if fence.lower is None:
        return c
    return (
        F.when(c < F.lit(fence.lower), F.lit(fence.lower))
        .when(c > F.lit(fence.upper), F.lit(fence.upper))
        .otherwise(c)
    )


def cap_outliers(lines: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Clamp each fenced column, keeping every row and the column order."""
    return lines.withColumns({c: clamp(c, f) for c, f in fences.items()})
