"""Fitted models in storage: fit once, score many times.

A saved pair of models is a one-row Parquet table with the parameters as
doubles, so nothing is lost in storing, beside what a later reader asks about
them: the date they were fitted at, on how many customers, and whether the fits
converged. A folder holds one pair and is never replaced; a new fit goes to a new
folder, so scores can always be traced to their models.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from customer_value.functions.time import as_timestamp
from customer_value.operators.purchase_model import PurchaseFit, PurchaseParams
from customer_value.operators.spend_model import SpendFit, SpendParams


@dataclass(frozen=True)
class FittedModels:
    fitted_at: dt.datetime
    purchase: PurchaseFit
    spend: SpendFit


def _columns(prefix: str, fit: PurchaseFit | SpendFit) -> dict[str, tuple[str, object]]:
    """Column name to (type, value) for one fit."""
    values = {f"{prefix}_{f.name}": ("double", getattr(fit.params, f.name)) for f in fields(fit.params)}
    return values | {
        f"{prefix}_customers": ("bigint", fit.customers),
        f"{prefix}_converged": ("boolean", fit.converged),
        f"{prefix}_iterations": ("int", fit.iterations),
        f"{prefix}_objective": ("double", fit.objective),
    }


def models_frame(spark: SparkSession, models: FittedModels) -> DataFrame:
    """Both models as one row."""
    columns = {"fitted_at": ("timestamp_ntz", models.fitted_at)}
    columns |= _columns("purchase", models.purchase) | _columns("spend", models.spend)
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items())
    return spark.createDataFrame([tuple(value for _, value in columns.values())], schema)


def save_models(spark: SparkSession, models: FittedModels, path: str) -> None:
    """Write the models to a new folder; fails if there is one already."""
    models_frame(spark, models).coalesce(1).write.mode("errorifexists").parquet(path)


def load_models(spark: SparkSession, path: str) -> FittedModels:
    """The models saved at ``path``."""
    rows = spark.read.parquet(path).collect()
    if len(rows) != 1:
        raise ValueError(f"{path} holds {len(rows)} rows, not one pair of models")
    row = rows[0].asDict()

    def fit(prefix: str, kind, params):
        own = {name.removeprefix(f"{prefix}_"): value for name, value in row.items() if name.startswith(f"{prefix}_")}
        return kind(params=params(*(own.pop(f.name) for f in fields(params))), **own)

    return FittedModels(
        as_timestamp(row["fitted_at"]), fit("purchase", PurchaseFit, PurchaseParams), fit("spend", SpendFit, SpendParams)
    )
