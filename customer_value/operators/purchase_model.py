"""Beta-geometric / negative-binomial (BG/NBD) model of repeat purchasing.

An active customer buys at a Poisson rate drawn from Gamma(r, alpha) and
drops out after each purchase with a probability drawn from Beta(a, b)
(Fader, Hardie and Lee, 2005).  With x purchases, the last at tx, and a
customer age T (weeks):

    K     = lnG(r+x) - lnG(r) + r ln alpha + lnG(a+b) + lnG(b+x) - lnG(b) - lnG(a+b+x)
    A     = -(r+x) ln(alpha+T)
    B     = ln a - ln(b+x-1) - (r+x) ln(alpha+tx)        (absent when x = 0)
    LL    = K + ln(e^A + e^B)
    alive = 1 / (1 + e^(B-A))

Every formula is a Column expression, so likelihood, gradient and forecasts
are evaluated by Spark in generated code; the fit sends only sums to the
driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.functions.special import lgamma, logaddexp
from customer_value.operators.optimize import StagedProjection, evaluate_points, minimize_newton
from customer_value.session import reliable_checkpoint

SERIES_EPS = 1e-17
MAX_UNROLLED_TERMS = 96
#: Numerical integration stops where the integrand has fallen by e to this power.
NODE_RANGE = 36.0
LEAST_LOG_Q = -650.0
MOST_PURCHASES = 1e9


@dataclass(frozen=True)
class PurchaseParams:
    r: float
    alpha: float
    a: float
    b: float

    def as_tuple(self):
        return (self.r, self.alpha, self.a, self.b)


DEFAULT_PURCHASE_PARAMS = PurchaseParams(7.0, 204.0, 0.54, 4.8)


@dataclass(frozen=True)
class PurchaseFit:
    params: PurchaseParams
    customers: int
    converged: bool
    iterations: int
    objective: float


def _x(frequency: Column) -> Column:
    return frequency.cast("double")


def _c(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def _a_b_terms(x: Column, tx: Column, t_age: Column, p: PurchaseParams) -> tuple[Column, Column]:
    r, alpha, a, b = (_c(v) for v in p.as_tuple())
    rx = r + x
    a_term = -rx * F.log(alpha + t_age)
    b_term = F.log(a) - F.log(b + x - 1.0) - rx * F.log(alpha + tx)
    return a_term, b_term


def probability_alive(frequency: Column, recency: Column, tenure: Column, p: PurchaseParams) -> Column:
    """Probability that the customer is still active; 1 when x = 0."""
    x = _x(frequency)
    a_term, b_term = _a_b_terms(x, recency, tenure, p)
    return F.when(x > 0, 1.0 / (1.0 + F.exp(b_term - a_term))).otherwise(F.lit(1.0))


def log_likelihood(frequency: Column, recency: Column, tenure: Column, p: PurchaseParams) -> Column:
    """Per-customer log-likelihood; finite for any x.

    Parameters may be numbers or Columns; numeric ones fold to constants.
    """
    x = _x(frequency)
    r, alpha, a, b = (_c(v) for v in p.as_tuple())
    k = (
        lgamma(r + x)
        - lgamma(r)
        + r * F.log(alpha)
        + lgamma(a + b)
        + lgamma(b + x)
        - lgamma(b)
        - lgamma(a + b + x)
    )
    a_term, b_term = _a_b_terms(x, recency, tenure, p)
    return k + F.when(x > 0, logaddexp(a_term, b_term)).otherwise(a_term)


def _digamma(z: float) -> float:
    """Scalar digamma for parameters (driver side, constants of a pass)."""
    shift = 0.0
    while z < 8.0:
        shift -= 1.0 / z
        z += 1.0
    inv2 = 1.0 / (z * z)
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 * 5 / 660))))
    return shift + math.log(z) - 0.5 / z - series


def series_terms(p: PurchaseParams, max_t: float, min_frequency: float = 0.0) -> int | None:
    """Terms of the hypergeometric series needed for every customer up to ``max_t``.

    Bounds each term using the largest ``z = t/(alpha+T+t)`` (T = 0) and the
    smallest ``c = a+b+x-1``; the tail beyond the returned count is below
    ``SERIES_EPS`` relative to the sum. None if over ``MAX_UNROLLED_TERMS``
    would be needed, as for a small ``alpha``.
    """
    if max_t <= 0:
        return 1
    z = max_t / (p.alpha + max_t)
    u = p.a + p.b - 1.0 - p.r
    c = p.a + p.b + min_frequency - 1.0
    term = abs(u) * z
    total = term
    for j in range(1, MAX_UNROLLED_TERMS + 1):
        ratio = z * abs(u + j) * abs(p.a + j - 1.0) / ((c + j) * (j + 1.0))
        term *= ratio
        total += term
        if ratio < 1.0 and term <= SERIES_EPS * max(1.0, total) and term * ratio / (1.0 - ratio) <= SERIES_EPS * max(1.0, total):
            return j + 1
    return None


def _sql_double(value: float) -> str:
    """A Spark SQL double literal that reads back as exactly ``value``."""
    return f"({float(value)!r}D)".replace("e", "E")


def _series_sum(u: float, a: float, c: Column, z: Column, n: int) -> Column:
    """sum_{j=1..n} s_j with s_1 = u z and s_{j+1} = s_j (u+j)(a+j-1) z / ((c+j)(j+1))."""
    inner = F.lit(1.0)
    for j in range(n - 1, 0, -1):
        ratio = F.lit((u + j) * (a + j - 1.0) / (j + 1.0)) * z / (c + float(j))
        inner = 1.0 + ratio * inner
    return F.lit(u) * z * inner


def _series_sum_of_columns(u: float, a: float, c_name: str, z_name: str, n: int) -> Column:
    """:func:`_series_sum` over the columns ``c_name`` and ``z_name``, as one SQL expression.

    The unrolled series has a few hundred operators.  Parsing it from one
    string is a single call into the JVM, where building it from Column
    objects costs a call per operator; the expression tree is the same.
    """
    z, c = f"`{z_name}`", f"`{c_name}`"
    inner = "1.0D"
    for j in range(n - 1, 0, -1):
        ratio = _sql_double((u + j) * (a + j - 1.0) / (j + 1.0))
        inner = f"(1.0D + {ratio} * {z} / ({c} + {_sql_double(j)}) * {inner})"
    return F.expr(f"{_sql_double(u)} * {z} * {inner}")


def quadrature_nodes(p: PurchaseParams, max_t: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Step and nodes (ln q, ln(1-q)) with ``q = 1/(1+e^-v)`` for the integral in ``_integral_forecast``.

    On the whole line of v the trapezoidal rule converges exponentially: the
    integrand is small within pi/2 of the real line, and its peak is at least
    ``1/sqrt(a)`` wide. At both ends it has fallen by ``e^-NODE_RANGE`` for
    every customer with up to ``MOST_PURCHASES`` purchases, so the number of
    nodes grows with ln(1/alpha), not with 1/alpha.
    """
    step = min(0.25, 0.8 / math.sqrt(p.a))
    low = -(math.log1p(max_t / p.alpha) + math.log(MOST_PURCHASES) + NODE_RANGE / p.a)
    high = NODE_RANGE / p.b + max(0.0, math.log(p.a / p.b)) + 3.0
    v = np.arange(low, high, step)
    return step, -np.logaddexp(0.0, -v), -np.logaddexp(0.0, v)


def _integral_forecast(c: Column, k: Column, p: PurchaseParams, max_t: float) -> Column:
    """Expected purchases of an active customer by numerical integration.

    The buying rate of an active customer is distributed as Gamma(r+x, alpha+T)
    and the chance q to stop after a purchase as Beta(a, b+x), which makes

        E = integral over q of Beta(q; a, b+x) (1 - (1 + k q)^-(r+x)) / q,   k = t/(alpha+T)

    The last factor no longer changes where q is next to nothing, so q stops
    there at a number that can be divided by.
    """
    step, log_q, log_rest = quadrature_nodes(p, max_t)
    parts = zip((p.a * log_q).tolist(), log_rest.tolist(), np.exp(np.maximum(log_q, LEAST_LOG_Q)).tolist())
    nodes = ", ".join(f"struct({_sql_double(w)} AS w, {_sql_double(rest)} AS rest, {_sql_double(q)} AS q)" for w, rest, q in parts)

    def integral(of: Column) -> Column:
        def added(total: Column, node: Column) -> Column:
            bought = F.expm1(-of["s"] * F.log1p(of["k"] * node["q"])) / node["q"]
            return total - F.exp(node["w"] + of["b"] * node["rest"] - of["log_beta"]) * bought

        return F.lit(step) * F.aggregate(F.expr(f"array({nodes})"), F.lit(0.0), added)

    b = c + F.lit(1.0 - p.a)  # b + x
    log_beta = F.lit(math.lgamma(p.a)) + lgamma(b) - lgamma(b + F.lit(p.a))
    # What doesn't change from node to node is worked out once, as the single element of an array.
    of = F.struct(b.alias("b"), (b + F.lit(p.r - p.b)).alias("s"), k.alias("k"), log_beta.alias("log_beta"))
    return F.transform(F.array(of), integral)[0]


def _horizon_ratio(t: float | Column, tenure: Column, p: PurchaseParams, max_t: float) -> Column:
    """``t/(alpha+T+t)`` for the series or ``t/(alpha+T)`` for the integral, whichever ``max_t`` calls for."""
    t = _c(t)
    before = F.lit(p.alpha) + tenure
    return t / (before if series_terms(p, max_t) is None else before + t)


def _active_forecast(c: Column, ratio: Column, p: PurchaseParams, max_t: float, names: tuple[str, str] | None = None) -> Column:
    """Expected purchases of an active customer in the next t weeks, t up to ``max_t``, from its ``_horizon_ratio``.

    Uses Euler's transformation of the Gauss hypergeometric function, which
    stays finite for any x and has a limit at a = 1:

        u = a+b-1-r,  c = a+b+x-1,  z = t/(alpha+T+t),  L = ln(1-z)
        g = -expm1((a-1) L)/(a-1)    (-L when a = 1)
        E = c g - e^((a-1) L) * sum_j s_j

    Where the series converges slowly, the integral takes its place. ``names``
    gives the names of c and the ratio if they are plain columns.
    """
    n = series_terms(p, max_t)
    if n is None:
        return _integral_forecast(c, ratio, p, max_t)
    z = ratio
    u = p.a + p.b - 1.0 - p.r
    log1mz = F.log1p(-z)
    if abs(p.a - 1.0) < 1e-12:
        g = -log1mz
    else:
        g = -F.expm1(F.lit(p.a - 1.0) * log1mz) / F.lit(p.a - 1.0)
    series = _series_sum_of_columns(u, p.a, *names, n) if names else _series_sum(u, p.a, c, z, n)
    return c * g - F.exp(F.lit(p.a - 1.0) * log1mz) * series


def expected_purchases(frequency: Column, recency: Column, tenure: Column, t: float, p: PurchaseParams) -> Column:
    """Expected purchases in the next ``t`` weeks (``t >= 0``)."""
    if t < 0:
        raise ValueError("horizon t must be >= 0")
    if t == 0:
        return F.lit(0.0)
    c = F.lit(p.a + p.b - 1.0) + _x(frequency)
    ratio = _horizon_ratio(t, tenure, p, t)
    return probability_alive(frequency, recency, tenure, p) * _active_forecast(c, ratio, p, t)


def with_expected_purchases(
    summary: DataFrame, horizons: dict[str, float | Column], p: PurchaseParams, max_t: float | None = None
) -> DataFrame:
    """Add one column per named horizon: expected purchases in the next t weeks.

    A horizon is a number or a column of the summary; for columns, ``max_t``
    says how far they go at most.  Staged projections: alive, c and each
    horizon's ratio become columns first, so the long series refers to plain columns
    and the generated code stays small however many terms it needs.
    """
    numbers = [t for t in horizons.values() if not isinstance(t, Column)]
    if any(t < 0 for t in numbers):
        raise ValueError("horizons must be >= 0")
    longest = max([float(t) for t in numbers] + ([float(max_t)] if max_t else []), default=0.0)
    staged = summary.withColumns(
        {
            "_ep_alive": probability_alive(F.col("frequency"), F.col("recency"), F.col("tenure"), p),
            "_ep_c": F.lit(p.a + p.b - 1.0) + _x(F.col("frequency")),
        }
    )
    staged = staged.withColumns(
        {f"_ep_z{i}": _horizon_ratio(t, F.col("tenure"), p, longest) for i, t in enumerate(horizons.values())}
    )
    forecasts = {
        name: F.col("_ep_alive") * _active_forecast(F.col("_ep_c"), F.col(f"_ep_z{i}"), p, longest, ("_ep_c", f"_ep_z{i}"))
        for i, name in enumerate(horizons)
    }
    return staged.withColumns(forecasts).drop("_ep_alive", "_ep_c", *[f"_ep_z{i}" for i in range(len(horizons))])


def purchase_log_likelihood(summary: DataFrame, p: PurchaseParams) -> DataFrame:
    """One row: customers, total_ll, mean_ll over the summary."""
    ll = log_likelihood(F.col("frequency"), F.col("recency"), F.col("tenure"), p)
    total = summary.agg(F.count("*").alias("customers"), F.sum(ll).alias("total_ll"))
    return total.select(
        "customers",
        "total_ll",
        F.when(F.col("customers") > 0, F.col("total_ll") / F.col("customers")).alias("mean_ll"),
    )


def customer_terms() -> StagedProjection:
    """Per-row parts of the likelihood that involve recency and tenure.

    Applies to rows of x, tx, t_age, w with the parameters as columns
    param_r, param_alpha, param_a and param_b.  Yields ``ll`` (the weighted
    ``ln(e^A + e^B)``) and its gradient ``g_r, g_alpha, g_a, g_b``; the
    log-gamma parts depend on x alone and are added from the x histogram.
    """
    c = F.col
    x, tx, t_age = c("x"), c("tx"), c("t_age")
    r, alpha, a, b = (c(f"param_{k}") for k in ("r", "alpha", "a", "b"))
    base = [
        c("point_id"), c("w"), x, r.alias("r"), alpha.alias("alpha"), a.alias("a"), b.alias("b"),
        (r + x).alias("rx"), (b + x).alias("bx"),
        F.log(alpha + t_age).alias("lat"), F.log(alpha + tx).alias("latx"),
        (alpha + t_age).alias("at"), (alpha + tx).alias("atx"),
    ]
    terms = [
        c("*"),
        (-c("rx") * c("lat")).alias("term_a"),
        (F.log(c("a")) - F.log(c("bx") - 1.0) - c("rx") * c("latx")).alias("term_b"),
    ]
    alive = [
        c("*"),
        F.when(c("x") > 0, 1.0 / (1.0 + F.exp(c("term_b") - c("term_a")))).otherwise(F.lit(1.0)).alias("alive"),
        F.when(c("x") > 0, logaddexp(c("term_a"), c("term_b"))).otherwise(c("term_a")).alias("ll_row"),
    ]
    dead = 1.0 - c("alive")
    out = [
        c("point_id"),
        (c("w") * c("ll_row")).alias("ll"),
        (c("w") * (-c("alive") * c("lat") - dead * c("latx"))).alias("g_r"),
        (c("w") * (-c("rx") * (c("alive") / c("at") + dead / c("atx")))).alias("g_alpha"),
        (c("w") * dead / c("a")).alias("g_a"),
        (c("w") * (-dead / (c("bx") - 1.0))).alias("g_b"),
    ]
    return StagedProjection([base, terms, alive, out])


def count_terms(xs: np.ndarray, ns: np.ndarray, r: float, alpha: float, a: float, b: float):
    """Sum over the frequency histogram of the x-only likelihood part and its gradient.

    ``K(x) = lnG(r+x) - lnG(r) + r ln alpha + lnG(a+b) + lnG(b+x) - lnG(b) - lnG(a+b+x)``
    """
    lg = np.vectorize(math.lgamma)
    dg = np.vectorize(_digamma)
    total = float(np.sum(ns * (lg(r + xs) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b)
                               + lg(b + xs) - math.lgamma(b) - lg(a + b + xs))))
    n = float(np.sum(ns))
    psi_ab = _digamma(a + b)
    psi_abx = dg(a + b + xs)
    grad = np.array([
        float(np.sum(ns * (dg(r + xs) - _digamma(r) + math.log(alpha)))),
        n * r / alpha,
        float(np.sum(ns * (psi_ab - psi_abx))),
        float(np.sum(ns * (psi_ab + dg(b + xs) - _digamma(b) - psi_abx))),
    ])
    return total, grad


def _check_histogram(histogram) -> tuple[int, float]:
    """Customer count and largest tenure from the per-x statistics; raise on bad input."""
    n = int(sum(h["n"] for h in histogram))
    if n == 0:
        raise ValueError("cannot fit the purchase model on an empty summary")
    bad_times = int(sum(h["bad"] for h in histogram))
    if bad_times:
        raise ValueError(f"{bad_times} customers do not satisfy 0 <= recency <= tenure")
    bad_freq = int(sum(h["n"] for h in histogram if h["x"] is None or h["x"] < 0))
    if bad_freq:
        raise ValueError(f"{bad_freq} customers have no valid frequency")
    s = max((h["s"] for h in histogram if h["s"] is not None), default=None)
    if not s or s <= 0:
        raise ValueError("all tenures are zero; the purchase model cannot be fitted")
    return n, float(s)


def fit_purchase_model(
    summary: DataFrame,
    penalty: float = 0.001,
    initial: PurchaseParams = PurchaseParams(1.0, 1.0, 1.0, 1.0),
    max_iter: int = 300,
) -> PurchaseFit:
    """Penalised maximum likelihood for (r, alpha, a, b).

    Times are divided by the largest tenure ``s`` before fitting, the penalty
    ``penalty * (r^2 + alpha_s^2 + a^2 + b^2)`` applies to the scaled alpha,
    and the reported alpha is ``alpha_s * s``.  The objective is the negative
    mean log-likelihood plus the penalty, minimised over log-parameters.

    The summary is first reduced to distinct (x, tx, T) with counts: times
    are whole days over 7, so at scale this table stays bounded while the
    customer base grows.  It is checkpointed, then each optimiser pass is a
    single aggregate over it.  The log-gamma parts of the likelihood depend
    on x alone; they are summed over the small histogram of x (one row per
    distinct purchase count), so the per-customer expressions stay small.
    """
    stored = reliable_checkpoint(
        summary.groupBy(
            F.col("frequency").cast("double").alias("x"), F.col("recency"), F.col("tenure")
        ).agg(F.count("*").cast("double").alias("w"))
    )
    bad_times = (
        F.col("recency").isNull() | F.col("tenure").isNull()
        | (F.col("recency") < 0) | (F.col("recency") > F.col("tenure"))
    )
    histogram = stored.groupBy("x").agg(
        F.sum("w").alias("n"),
        F.max("tenure").alias("s"),
        F.sum(F.when(bad_times, F.col("w")).otherwise(0.0)).alias("bad"),
    ).collect()
    n, s = _check_histogram(histogram)
    compact = stored.select(
        "x", (F.col("recency") / F.lit(s)).alias("tx"), (F.col("tenure") / F.lit(s)).alias("t_age"), "w"
    )
    xs = np.array([h["x"] for h in histogram], dtype=float)
    ns = np.array([h["n"] for h in histogram], dtype=float)
    names = ("r", "alpha", "a", "b")
    terms = customer_terms()
    sums = [F.sum("ll").alias("ll")] + [F.sum(f"g_{k}").alias(f"g{i}") for i, k in enumerate(names)]

    def fun_grads(thetas: np.ndarray):
        values = np.exp(thetas)
        rows = evaluate_points(compact, names, values, sums, terms)
        out = []
        for v, row in zip(values, rows):
            k_total, k_grad = count_terms(xs, ns, *v)
            ll = row["ll"] + k_total
            g = np.array([row[f"g{i}"] for i in range(4)]) + k_grad
            f = -ll / n + penalty * float(v @ v)
            grad_p = -g / n + 2.0 * penalty * v
            out.append((f, grad_p * v))
        return out

    x0 = np.log(np.array(initial.as_tuple(), dtype=float))
    res = minimize_newton(fun_grads, x0, max_iter=max_iter)
    r, alpha_s, a, b = np.exp(res.x)
    return PurchaseFit(
        PurchaseParams(float(r), float(alpha_s * s), float(a), float(b)),
        customers=int(n),
        converged=bool(res.converged),
        iterations=res.iterations,
        objective=float(res.value),
    )


def fit_frame(spark, fit: PurchaseFit) -> DataFrame:
    p = fit.params
    return spark.createDataFrame(
        [(p.r, p.alpha, p.a, p.b, fit.customers, fit.converged)],
        "r double, alpha double, a double, b double, customers bigint, converged boolean",
    )


def purchase_count_probabilities(tenure: Column, p: PurchaseParams, max_n: int) -> list[Column]:
    """P(n | T) for n = 0..max_n: the model's distribution of purchases in (0, T]."""
    r, alpha, a, b = p.as_tuple()
    log_beta_ab = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    base = F.lit(r) * F.log(F.lit(alpha) / (F.lit(alpha) + tenure))
    share = tenure / (F.lit(alpha) + tenure)
    nb = []
    for j in range(max_n + 1):
        coef = math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1.0)
        nb.append(F.exp(F.lit(coef) + base) * F.pow(share, F.lit(float(j))))
    probs = []
    cumulative = F.lit(0.0)
    for n in range(max_n + 1):
        first = math.exp(math.lgamma(a) + math.lgamma(b + n) - math.lgamma(a + b + n) - log_beta_ab)
        prob = F.lit(first) * nb[n]
        if n > 0:
            second = math.exp(
                math.lgamma(a + 1.0) + math.lgamma(b + n - 1.0) - math.lgamma(a + b + n) - log_beta_ab
            )
            prob = prob + F.lit(second) * (1.0 - cumulative)
        cumulative = cumulative + nb[n]
        probs.append(prob)
    return probs


def frequency_fit_table(summary: DataFrame, p: PurchaseParams, max_n: int = 6) -> DataFrame:
    """Actual against modelled number of customers at each purchase count 0..max_n.

    One aggregate pass: for each n the count of customers with that frequency
    and the sum over customers of P(n | T).
    """
    probs = purchase_count_probabilities(F.col("tenure"), p, max_n)
    aggs = []
    for n, prob in enumerate(probs):
        aggs.append(F.count_if(F.col("frequency") == n).alias(f"actual_{n}"))
        aggs.append(F.coalesce(F.sum(prob), F.lit(0.0)).alias(f"modelled_{n}"))
    totals = summary.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).cast("int").alias("n"),
                F.col(f"actual_{n}").cast("bigint").alias("actual"),
                F.col(f"modelled_{n}").alias("modelled"),
            )
            for n in range(max_n + 1)
        ]
    )
    return totals.select(F.inline(rows))
