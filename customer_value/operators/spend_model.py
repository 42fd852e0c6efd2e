"""Gamma-gamma model of spend per purchase (Fader and Hardie, 2013).

With x purchases of mean value m:

    LL    = lnG(px+q) - lnG(px) - lnG(q) + q ln v + (px-1) ln m + px ln x - (px+q) ln(v+xm)
    spend = p (v + x m) / (p x + q - 1)           defined while p x + q > 1

A fitted ``q`` below 1 is valid: the population mean is then undefined but
each customer's conditional expectation still exists.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.functions.special import lgamma
from customer_value.operators.purchase_model import _digamma as digamma_value
from customer_value.operators.optimize import StagedProjection, evaluate_points, minimize_newton
from customer_value.session import reliable_checkpoint


@dataclass(frozen=True)
class SpendParams:
    p: float
    q: float
    v: float

    def as_tuple(self):
        return (self.p, self.q, self.v)


DEFAULT_SPEND_PARAMS = SpendParams(4.1, 0.66, 4.0)


@dataclass(frozen=True)
class SpendFit:
    params: SpendParams
    customers: int
    converged: bool
    iterations: int
    objective: float


def _c(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def log_likelihood(frequency: Column, monetary: Column, s: SpendParams) -> Column:
    """Per-customer log-likelihood; parameters may be numbers or Columns."""
    x = frequency.cast("double")
    p, q, v = (_c(z) for z in s.as_tuple())
    px = p * x
    return (
        lgamma(px + q)
        - lgamma(px)
        - lgamma(q)
        + q * F.log(v)
        + (px - 1.0) * F.log(monetary)
        + px * F.log(x)
        - (px + q) * F.log(v + x * monetary)
    )


def expected_spend(frequency: Column, monetary: Column, s: SpendParams) -> Column:
    """Expected spend per future purchase; fails the job where p x + q <= 1."""
    x = frequency.cast("double")
    denom = F.lit(s.p) * x + F.lit(s.q - 1.0)
    value = F.lit(s.p) * (F.lit(s.v) + x * monetary) / denom
    return F.when(
        denom <= 0,
        F.raise_error(F.lit("expected spend is undefined where p*x + q <= 1")),
    ).otherwise(value)


def spend_log_likelihood(summary: DataFrame, s: SpendParams) -> DataFrame:
    ll = log_likelihood(F.col("frequency"), F.col("monetary"), s)
    total = summary.agg(F.count("*").alias("customers"), F.sum(ll).alias("total_ll"))
    return total.select(
        "customers",
        "total_ll",
        F.when(F.col("customers") > 0, F.col("total_ll") / F.col("customers")).alias("mean_ll"),
    )


def customer_terms() -> StagedProjection:
    """Per-row sums that involve v: with L = ln(v + x m), the weighted
    ``x L``, ``L``, ``x / (v + x m)`` and ``1 / (v + x m)``.

    Every other part of the likelihood is linear in p and q over sums fixed
    before the fit, or depends on x alone (the x histogram).
    """
    c = F.col
    base = [
        c("point_id"), c("w"), c("x"),
        F.log(c("param_v") + c("x") * c("m")).alias("log_vxm"),
        (1.0 / (c("param_v") + c("x") * c("m"))).alias("inv_vxm"),
    ]
    out = [
        c("point_id"),
        (c("w") * c("x") * c("log_vxm")).alias("s_xl"),
        (c("w") * c("log_vxm")).alias("s_l"),
        (c("w") * c("x") * c("inv_vxm")).alias("s_xi"),
        (c("w") * c("inv_vxm")).alias("s_i"),
    ]
    return StagedProjection([base, out])


def fit_spend_model(
    summary: DataFrame,
    penalty: float = 0.01,
    initial: SpendParams = SpendParams(1.0, 1.0, 1.0),
    max_iter: int = 300,
) -> SpendFit:
    """Penalised maximum likelihood for (p, q, v).

    Minimises ``-mean(LL) + penalty * (p^2 + q^2 + v^2)`` over
    log-parameters.  Only ``ln(v + x m)`` couples a parameter to each
    customer's spend, so each optimiser pass is one small aggregate over the
    checkpointed (x, m, count) table; the rest comes from sums fixed before
    the fit and from the histogram of x.
    """
    compact = reliable_checkpoint(
        summary.groupBy(
            F.col("frequency").cast("double").alias("x"), F.col("monetary").alias("m")
        ).agg(F.count("*").cast("double").alias("w"))
    )
    bad_m = F.col("m").isNull() | F.isnan("m") | (F.col("m") <= 0)
    safe_m = F.when(bad_m, F.lit(1.0)).otherwise(F.col("m"))
    histogram = compact.groupBy("x").agg(
        F.sum("w").alias("n"),
        F.sum(F.when(bad_m, F.col("w")).otherwise(0.0)).alias("bad_m"),
        F.sum(F.col("w") * F.col("x") * F.log(safe_m)).alias("xlm"),
        F.sum(F.col("w") * F.log(safe_m)).alias("lm"),
    ).collect()
    n = int(sum(h["n"] for h in histogram))
    if n == 0:
        raise ValueError("cannot fit the spend model on an empty summary")
    bad = int(sum(h["bad_m"] for h in histogram))
    if bad:
        raise ValueError(f"{bad} customers have monetary <= 0")
    bad_x = int(sum(h["n"] for h in histogram if h["x"] is None or h["x"] <= 0))
    if bad_x:
        raise ValueError(f"{bad_x} customers have no purchases")
    fixed = {
        "xlm": sum(h["xlm"] for h in histogram),
        "lm": sum(h["lm"] for h in histogram),
        "xlx": sum(h["n"] * h["x"] * math.log(h["x"]) for h in histogram),
    }
    xs = np.array([h["x"] for h in histogram], dtype=float)
    ns = np.array([h["n"] for h in histogram], dtype=float)
    lg = np.vectorize(math.lgamma)
    dg = np.vectorize(digamma_value)
    names = ("p", "q", "v")
    terms = customer_terms()
    sums = [F.sum(k).alias(k) for k in ("s_xl", "s_l", "s_xi", "s_i")]

    def fun_grads(thetas: np.ndarray):
        values = np.exp(thetas)
        rows = evaluate_points(compact, names, values, sums, terms)
        out = []
        for (p, q, v), row in zip(values, rows):
            px = p * xs
            ll = (
                float(np.sum(ns * (lg(px + q) - lg(px) - math.lgamma(q))))
                + q * math.log(v) * n
                + p * fixed["xlm"] - fixed["lm"] + p * fixed["xlx"]
                - (p * row["s_xl"] + q * row["s_l"])
            )
            psi = dg(px + q)
            g = np.array([
                float(np.sum(ns * xs * (psi - dg(px)))) + fixed["xlm"] + fixed["xlx"] - row["s_xl"],
                float(np.sum(ns * (psi - digamma_value(q)))) + n * math.log(v) - row["s_l"],
                q * n / v - (p * row["s_xi"] + q * row["s_i"]),
            ])
            vec = np.array([p, q, v])
            f = -ll / n + penalty * float(vec @ vec)
            out.append((f, (-g / n + 2.0 * penalty * vec) * vec))
        return out

    res = minimize_newton(fun_grads, np.log(np.array(initial.as_tuple())), max_iter=max_iter)
    p, q, v = (float(z) for z in np.exp(res.x))
    return SpendFit(SpendParams(p, q, v), int(n), bool(res.converged), res.iterations, float(res.value))


def fit_frame(spark, fit: SpendFit) -> DataFrame:
    s = fit.params
    return spark.createDataFrame(
        [(s.p, s.q, s.v, fit.customers, fit.converged)],
        "p double, q double, v double, customers bigint, converged boolean",
    )
