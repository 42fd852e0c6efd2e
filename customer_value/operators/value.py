"""Discounted lifetime value and quartile value segments.

Lifetime value over ``months`` sums, month by month, the expected purchases
in that month times the expected spend per purchase, discounted at a monthly
rate:

    clv = sum_{k=1..months} S (E(k f) - E((k-1) f)) / (1 + rate)^k,   E(0) = 0

with ``f`` weeks per month (4.345 by default).  It is a projection over the
summary: no join and no shuffle.

Segments cut customers at the exact 25/50/75% quantiles of clv into D, C, B
and A (A the highest).  Bins are closed on the right, the lowest includes the
minimum, equal values share a label, and repeated edges are an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.operators.purchase_model import (
    PurchaseParams,
    expected_purchases,
    with_expected_purchases,
)
from customer_value.operators.quantiles import approx_quantiles, exact_quantiles
from customer_value.operators.spend_model import SpendParams, expected_spend

WEEKS_PER_MONTH = 4.345
MONTHLY_DISCOUNT_RATE = 0.01
SEGMENT_LABELS = ("D", "C", "B", "A")
SEGMENT_PROBS = (0.25, 0.5, 0.75)


class RepeatedSegmentEdges(ValueError):
    """Quartile edges are not distinct, so segments cannot be formed."""


def lifetime_value(
    frequency: Column,
    recency: Column,
    tenure: Column,
    monetary: Column,
    purchase: PurchaseParams,
    spend: SpendParams,
    months: int = 3,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
    weeks_per_month: float = WEEKS_PER_MONTH,
) -> Column:
    if months < 1:
        raise ValueError("months must be at least 1")
    spend_col = expected_spend(frequency, monetary, spend)
    previous: Column = F.lit(0.0)
    total: Column = F.lit(0.0)
    for k in range(1, months + 1):
        current = expected_purchases(frequency, recency, tenure, k * weeks_per_month, purchase)
        total = total + (current - previous) / F.lit((1.0 + discount_rate) ** k)
        previous = current
    return spend_col * total


def with_lifetime_value(
    summary: DataFrame,
    purchase: PurchaseParams,
    spend: SpendParams,
    months: int = 3,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
    weeks_per_month: float = WEEKS_PER_MONTH,
    name: str = "clv",
) -> DataFrame:
    """Add lifetime value ``name``, computing each month's forecast as its own column."""
    if months < 1:
        raise ValueError("months must be at least 1")
    horizons = {f"_lv_e{k}": k * weeks_per_month for k in range(1, months + 1)}
    staged = with_expected_purchases(summary, horizons, purchase)
    total: Column = F.lit(0.0)
    previous: Column = F.lit(0.0)
    for k in range(1, months + 1):
        current = F.col(f"_lv_e{k}")
        total = total + (current - previous) / F.lit((1.0 + discount_rate) ** k)
        previous = current
    value = expected_spend(F.col("frequency"), F.col("monetary"), spend) * total
    return staged.withColumn(name, value).drop(*horizons)


def segment_edges(scored: DataFrame, column: str = "clv") -> tuple[float, float, float]:
    """Exact quartile edges of ``column``; raises when min, edges and max repeat."""
    q = exact_quantiles(scored, [column], [0.0, *SEGMENT_PROBS, 1.0])[column]
    if q[0] is None:
        raise ValueError(f"no {column} values to segment")
    if len(set(q)) < len(q):
        raise RepeatedSegmentEdges(f"{column} quartile edges repeat: {q}")
    return q[1], q[2], q[3]


def approx_segment_edges(scored: DataFrame, column: str = "clv", accuracy: int = 10_000) -> tuple[float, float, float]:
    """Approximate quartile edges of ``column``, interpolated as the exact ones are."""
    edges = approx_quantiles(scored, [column], SEGMENT_PROBS, accuracy)[column]
    if edges[0] is None:
        raise ValueError(f"no {column} values to segment")
    return tuple(edges)


def segment_label(column: Column, edges: tuple[float, float, float]) -> Column:
    e1, e2, e3 = edges
    d, c, b, a = SEGMENT_LABELS
    return (
        F.when(column <= F.lit(e1), F.lit(d))
        .when(column <= F.lit(e2), F.lit(c))
        .when(column <= F.lit(e3), F.lit(b))
        .when(column.isNotNull(), F.lit(a))
    )


def value_segments(scored: DataFrame, column: str = "clv") -> DataFrame:
    """Add ``segment`` by exact quartile of ``column``."""
    edges = segment_edges(scored, column)
    return scored.withColumn("segment", segment_label(F.col(column), edges))
