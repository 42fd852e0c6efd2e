"""Scoring with stored models: an occasional fit, and frequent scores of the current customers from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.functions.time import as_timestamp, ts_literal
from customer_value.operators.purchase_model import fit_purchase_model
from customer_value.operators.saved_models import FittedModels, load_models, save_models
from customer_value.operators.spend_model import fit_spend_model
from customer_value.operators.summary import DEFAULT_AS_OF
from customer_value.plans.holdout import DEFAULT_CUTOFF
from customer_value.plans.inputs import invoice_lines
from customer_value.plans.scoring import (
    PURCHASE_PENALTY,
    SPEND_PENALTY,
    checkpointed_summary,
    score_with_parameters,
    warn_if_unconverged,
)
from customer_value.session import work_path


def fit_models(
    lines: DataFrame, fit_date=DEFAULT_CUTOFF, purchase_penalty: float = PURCHASE_PENALTY, spend_penalty: float = SPEND_PENALTY
) -> FittedModels:
    """Both models, fitted on the repeat customers of the lines before ``fit_date``; fails if there are none."""
    summary = checkpointed_summary(lines.where(F.col("invoice_ts") < ts_literal(fit_date)), fit_date)
    purchase, spend = fit_purchase_model(summary, purchase_penalty), fit_spend_model(summary, spend_penalty)
    warn_if_unconverged(purchase=purchase, spend=spend)
    return FittedModels(as_timestamp(fit_date), purchase, spend)


def score_with_saved_models(lines: DataFrame, path: str, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Scores of all repeat customers at ``as_of`` from the models saved at ``path``; nothing is fitted.

    Customers who came after the fit are scored like the others. Fails if the
    models are younger than ``as_of``: scores would know the future.
    """
    models = load_models(lines.sparkSession, path)
    if as_timestamp(as_of) < models.fitted_at:
        raise ValueError(f"the models at {path} were fitted at {models.fitted_at}, after the analysis date {as_of}")
    return score_with_parameters(lines, models.purchase.params, models.spend.params, as_of, months)


def score_with_saved_models_job(
    spark: SparkSession, folder: str, fit_date=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, months: int = 3, models: str | None = None
) -> DataFrame:
    """Fit and save the models, then score from storage.

    ``models`` names the folder for the models, by default a new one under the
    session's checkpoint folder.
    """
    lines = invoice_lines(spark, folder)
    if as_timestamp(as_of) < as_timestamp(fit_date):
        raise ValueError("as_of must not be before fit_date")
    path = models or work_path(spark, "models")
    save_models(spark, fit_models(lines, fit_date), path)
    return score_with_saved_models(lines, path, as_of, months)
