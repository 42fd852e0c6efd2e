"""The scoring job: raw invoice lines to one scored row per repeat customer.

Stages and where they cross a boundary:

1. Clean and cap the lines (one distributed quantile job for the fences).
2. Aggregate a history per customer (two-phase shuffle) and checkpoint it to
   the shared folder: everything after reads this small table.
3. Refuse purchases after the analysis date.
4. Fit the purchase and spend models on the repeat customers (one aggregate
   per optimiser step).
5. Forecast and value as one projection, checkpointed so the forecasts are
   computed once; the segment edges are one more small quantile job over it.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.functions.time import ts_literal
from customer_value.operators.purchase_model import (
    DEFAULT_PURCHASE_PARAMS,
    PurchaseFit,
    PurchaseParams,
    fit_purchase_model,
    with_expected_purchases,
)
from customer_value.operators.spend_model import (
    DEFAULT_SPEND_PARAMS,
    SpendFit,
    SpendParams,
    expected_spend,
    fit_spend_model,
)
from customer_value.operators.summary import (
    DEFAULT_AS_OF,
    customer_history,
    latest_purchase_guard,
    prepared_lines,
    summary_from_history,
)
from customer_value.operators.value import (
    MONTHLY_DISCOUNT_RATE,
    WEEKS_PER_MONTH,
    value_segments,
    with_lifetime_value,
)
from customer_value.session import reliable_checkpoint

PURCHASE_PENALTY = 0.001
SPEND_PENALTY = 0.01

# Forecast horizons in weeks; a month here is exactly four weeks.
PURCHASE_HORIZONS = {
    "expected_purc_1_week": 1.0,
    "expected_purc_1_month": 4.0,
    "expected_purc_3_month": 12.0,
}

SCORE_COLUMNS = [
    "customer_id",
    "recency",
    "tenure",
    "frequency",
    "monetary",
    "expected_purc_1_week",
    "expected_purc_1_month",
    "expected_purc_3_month",
    "expected_average_profit",
    "clv",
    "segment",
]


@dataclass
class ScoringResult:
    scores: DataFrame
    purchase_fit: PurchaseFit | None
    spend_fit: SpendFit | None


def checkpointed_summary(lines: DataFrame, as_of=DEFAULT_AS_OF, refuse_later: bool = False) -> DataFrame:
    """Repeat-customer summary from raw lines, read from a checkpointed history.

    With ``refuse_later``, raises when a kept line is dated after ``as_of`` or
    no customer has two invoices.
    """
    history = reliable_checkpoint(customer_history(prepared_lines(lines)))
    if refuse_later:
        latest_purchase_guard(history, as_of)
    return summary_from_history(history, as_of)


class UnconvergedFit(UserWarning):
    """A model is used whose fit did not reach a minimum."""


def warn_if_unconverged(**fits: PurchaseFit | SpendFit) -> None:
    """Warn for each fit that stopped without a minimum, as on customers who never leave."""
    for name, fit in fits.items():
        if not fit.converged:
            warnings.warn(
                f"the {name} model did not converge after {fit.iterations} steps: {fit.params}", UnconvergedFit, stacklevel=3
            )


def score_summary(
    summary: DataFrame,
    purchase: PurchaseParams,
    spend: SpendParams,
    months: int = 3,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
    weeks_per_month: float = WEEKS_PER_MONTH,
) -> DataFrame:
    """Forecasts, expected spend and lifetime value, staged over a few projections."""
    forecasts = with_expected_purchases(summary, PURCHASE_HORIZONS, purchase)
    valued = with_lifetime_value(forecasts, purchase, spend, months, discount_rate, weeks_per_month)
    return valued.withColumn(
        "expected_average_profit", expected_spend(F.col("frequency"), F.col("monetary"), spend)
    )


def score_with_parameters(
    lines: DataFrame,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    as_of=DEFAULT_AS_OF,
    months: int = 3,
    refuse_later: bool = True,
) -> DataFrame:
    """Score every repeat customer with given model parameters."""
    summary = checkpointed_summary(lines, as_of, refuse_later)
    scored = reliable_checkpoint(score_summary(summary, purchase, spend, months))
    return value_segments(scored).select(*SCORE_COLUMNS)


def score_customers(
    lines: DataFrame,
    as_of=DEFAULT_AS_OF,
    months: int = 3,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
) -> ScoringResult:
    """The whole scoring job, with both models fitted on the repeat customers."""
    if months < 1:
        raise ValueError("months must be at least 1")
    summary = checkpointed_summary(lines, as_of, refuse_later=True)
    purchase_fit = fit_purchase_model(summary, purchase_penalty)
    spend_fit = fit_spend_model(summary, spend_penalty)
    warn_if_unconverged(purchase=purchase_fit, spend=spend_fit)
    scored = reliable_checkpoint(score_summary(summary, purchase_fit.params, spend_fit.params, months))
    scores = value_segments(scored).select(*SCORE_COLUMNS)
    return ScoringResult(scores, purchase_fit, spend_fit)


def scores_at(lines: DataFrame, date, months: int = 3) -> DataFrame:
    """Scores as they would have been on ``date``: later lines count for nothing, not even for the fences."""
    return score_customers(lines.where(F.col("invoice_ts") < ts_literal(date)), date, months).scores
