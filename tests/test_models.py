"""Model, forecast and segmentation jobs against brute-force Python versions.

These jobs have no exact SQL form (fits are optimisations, forecasts need the
Gauss hypergeometric function), so the checks here recompute them row by row
in plain Python from the collected customer summary: the fits must sit at a
minimum of the penalised objective, forecasts and values must match a direct
series evaluation, segments must follow the quartile rule, and the CSV export
must read back unchanged.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from customer_value.operators.purchase_model import PurchaseParams, expected_purchases
from customer_value.operators.spend_model import SpendParams
from customer_value.operators.value import lifetime_value, value_segments
from customer_value.plans import customer_jobs, model_jobs
from customer_value.plans.model_jobs import DEFAULT_PURCHASE_PARAMS, DEFAULT_SPEND_PARAMS
from tests.compare import assert_same_rows


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def summary_rows(spark):
    rows = customer_jobs.customer_summary_job(spark, _folder("sf0.01")).collect()
    assert rows
    return rows


def purchase_ll(x, tx, t_age, r, alpha, a, b):
    k = (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b)
         + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x))
    a_term = -(r + x) * math.log(alpha + t_age)
    if x == 0:
        return k + a_term
    b_term = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(alpha + tx)
    top = max(a_term, b_term)
    return k + top + math.log(math.exp(a_term - top) + math.exp(b_term - top))


def spend_ll(x, m, p, q, v):
    px = p * x
    return (math.lgamma(px + q) - math.lgamma(px) - math.lgamma(q) + q * math.log(v)
            + (px - 1) * math.log(m) + px * math.log(x) - (px + q) * math.log(v + x * m))


def hyp2f1(a, b, c, z):
    term, total, k = 1.0, 1.0, 0
    while abs(term) > 1e-17 * abs(total):
        term *= (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total += term
        k += 1
    return total


def brute_expected(x, tx, t_age, t, r, alpha, a, b):
    if t == 0:
        return 0.0
    z = t / (alpha + t_age + t)
    c = a + b + x - 1
    head = c / (a - 1) * (1 - ((alpha + t_age) / (alpha + t_age + t)) ** (r + x) * hyp2f1(r + x, b + x, c, z))
    if x == 0:
        return head
    return head / (1 + a / (b + x - 1) * ((alpha + t_age) / (alpha + tx)) ** (r + x))


def brute_clv(x, tx, t_age, m, purchase, spend, months=3, rate=0.01, f=4.345):
    p, q, v = spend
    s = p * (v + x * m) / (p * x + q - 1)
    total, prev = 0.0, 0.0
    for k in range(1, months + 1):
        cur = brute_expected(x, tx, t_age, k * f, *purchase)
        total += (cur - prev) / (1 + rate) ** k
        prev = cur
    return s * total


def numeric_gradient(fun, theta, h=1e-5):
    g = np.zeros_like(theta)
    for i in range(theta.size):
        e = np.zeros_like(theta)
        e[i] = h
        g[i] = (fun(theta + e) - fun(theta - e)) / (2 * h)
    return g


def test_purchase_fit_is_the_penalised_minimum(spark, summary_rows):
    fit = model_jobs.fit_purchase_model_job(spark, _folder("sf0.01")).collect()[0]
    s = max(r["tenure"] for r in summary_rows)
    data = [(float(r["frequency"]), r["recency"] / s, r["tenure"] / s) for r in summary_rows]
    penalty = 0.001

    def objective(theta):
        r, alpha_s, a, b = np.exp(theta)
        ll = sum(purchase_ll(x, tx, t, r, alpha_s, a, b) for x, tx, t in data) / len(data)
        return -ll + penalty * (r * r + alpha_s * alpha_s + a * a + b * b)

    theta = np.log([fit["r"], fit["alpha"] / s, fit["a"], fit["b"]])
    assert fit["customers"] == len(summary_rows)
    assert fit["converged"]
    assert np.max(np.abs(numeric_gradient(objective, theta))) < 1e-6
    best = objective(theta)
    for i in range(4):
        for step in (-1e-3, 1e-3):
            moved = theta.copy()
            moved[i] += step
            assert objective(moved) > best


def test_spend_fit_is_the_penalised_minimum(spark, summary_rows):
    fit = model_jobs.fit_spend_model_job(spark, _folder("sf0.01")).collect()[0]
    data = [(float(r["frequency"]), r["monetary"]) for r in summary_rows]
    penalty = 0.01

    def objective(theta):
        p, q, v = np.exp(theta)
        ll = sum(spend_ll(x, m, p, q, v) for x, m in data) / len(data)
        return -ll + penalty * (p * p + q * q + v * v)

    theta = np.log([fit["p"], fit["q"], fit["v"]])
    assert fit["customers"] == len(summary_rows)
    assert fit["converged"]
    assert np.max(np.abs(numeric_gradient(objective, theta))) < 1e-6
    best = objective(theta)
    for i in range(3):
        for step in (-1e-3, 1e-3):
            moved = theta.copy()
            moved[i] += step
            assert objective(moved) > best


def test_expected_purchases_match_the_series(spark, summary_rows):
    params = DEFAULT_PURCHASE_PARAMS
    by_id = {r["customer_id"]: r for r in summary_rows}
    for t in (1.0, 4.0, 12.0):
        got = model_jobs.expected_purchases_job(spark, _folder("sf0.01"), t=t).collect()
        assert len(got) == len(summary_rows)
        for row in got:
            s = by_id[row["customer_id"]]
            want = brute_expected(s["frequency"], s["recency"], s["tenure"], t, *params.as_tuple())
            assert math.isclose(row["expected_purchases"], want, rel_tol=1e-9)


def test_worked_examples(spark):
    # A single made-up customer with the textbook parameter values.
    one = spark.createDataFrame([(2, 30.43, 38.86, 22.35)], "frequency long, recency double, tenure double, monetary double")
    purchase = PurchaseParams(0.243, 4.414, 0.793, 2.426)
    e = one.select(expected_purchases(F.col("frequency"), F.col("recency"), F.col("tenure"), 39.0, purchase)).first()[0]
    assert math.isclose(e, 1.2260281748, rel_tol=1e-9)
    assert math.isclose(brute_expected(2, 30.43, 38.86, 39.0, *purchase.as_tuple()), 1.2260281748, rel_tol=1e-9)
    clv = one.select(
        lifetime_value(F.col("frequency"), F.col("recency"), F.col("tenure"), F.col("monetary"),
                       purchase, SpendParams(6.25, 3.74, 15.44))
    ).first()[0]
    assert math.isclose(clv, 11.0858218492, rel_tol=1e-9)


def test_large_frequency_stays_finite(spark):
    # Made-up customers with very many invoices, far beyond any in the tables.
    rows = [(10**6, 99.0, 100.0, 5.0), (10**4, 50.0, 100.0, 5.0), (1, 0.0, 0.5, 5.0)]
    df = spark.createDataFrame(rows, "frequency long, recency double, tenure double, monetary double")
    e = df.select(expected_purchases(F.col("frequency"), F.col("recency"), F.col("tenure"), 4.0,
                                     DEFAULT_PURCHASE_PARAMS).alias("e")).collect()
    assert all(r["e"] is not None and math.isfinite(r["e"]) and r["e"] >= 0 for r in e)


def test_lifetime_value_matches_brute_force(spark, summary_rows):
    by_id = {r["customer_id"]: r for r in summary_rows}
    got = model_jobs.lifetime_value_job(spark, _folder("sf0.01")).collect()
    assert len(got) == len(summary_rows)
    for row in got:
        s = by_id[row["customer_id"]]
        want = brute_clv(s["frequency"], s["recency"], s["tenure"], s["monetary"],
                         DEFAULT_PURCHASE_PARAMS.as_tuple(), DEFAULT_SPEND_PARAMS.as_tuple())
        assert math.isclose(row["clv"], want, rel_tol=1e-9)


def brute_segments(values):
    e1, e2, e3 = np.quantile(np.array(values), [0.25, 0.5, 0.75])
    out = []
    for v in values:
        out.append("D" if v <= e1 else "C" if v <= e2 else "B" if v <= e3 else "A")
    return out


def test_segment_rule_with_ties(spark):
    values = [1, 2, 2, 2, 3, 4, 5, 6]
    got = value_segments(spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, clv double"))
    assert [r["segment"] for r in got.orderBy("i").collect()] == ["D", "D", "D", "D", "B", "B", "A", "A"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_value_segments_follow_exact_quartiles(spark, folder_name):
    got = model_jobs.value_segments_job(spark, _folder(folder_name)).collect()
    values = [r["clv"] for r in got]
    expected = [(r["customer_id"], r["clv"], seg) for r, seg in zip(got, brute_segments(values))]
    assert_same_rows(got, expected, key_columns=1)
    assert {r["segment"] for r in got} == {"A", "B", "C", "D"}


def test_top_lifetime_value_is_the_sorted_head(spark):
    scores = model_jobs.score_with_fixed_parameters_job(spark, _folder("sf0.01")).collect()
    ordered = sorted(scores, key=lambda r: (-r["clv"], r["customer_id"]))[:10]
    got = model_jobs.top_lifetime_value_job(spark, _folder("sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert [r["customer_id"] for r in got] == [r["customer_id"] for r in ordered]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_scores_csv_round_trip(spark, folder_name):
    folder = _folder(folder_name)
    written = model_jobs.write_scores_csv_job(spark, folder)
    direct = model_jobs.score_with_fixed_parameters_job(spark, folder)
    assert written.dtypes == direct.dtypes
    assert_same_rows(written.collect(), direct.collect(), rel=1e-12, key_columns=1)


def test_holdout_error_summary_aggregates_the_checks(spark):
    from customer_value.plans import holdout

    checks = holdout.holdout_purchase_check_job(spark, _folder("sf0.01")).collect()
    summary = holdout.holdout_error_summary_job(spark, _folder("sf0.01")).collect()
    assert len(summary) == 1
    got = summary[0]
    diffs = [r["predicted"] - r["actual"] for r in checks]
    assert got["customers"] == len(checks)
    assert got["actual_total"] == sum(r["actual"] for r in checks)
    assert math.isclose(got["predicted_total"], sum(r["predicted"] for r in checks), rel_tol=1e-9)
    assert math.isclose(got["mean_absolute_error"], sum(abs(d) for d in diffs) / len(diffs), rel_tol=1e-9)
    assert math.isclose(got["rmse"], math.sqrt(sum(d * d for d in diffs) / len(diffs)), rel_tol=1e-9)


def test_segment_forecasts_add_up_to_the_company_totals(spark):
    folder = _folder("sf0.01")
    scores = model_jobs.score_with_fixed_parameters_job(spark, folder).collect()
    by_segment = {r["segment"]: r for r in model_jobs.forecast_by_segment_job(spark, folder).collect()}
    totals = {r["t_weeks"]: r for r in model_jobs.total_expected_purchases_job(spark, folder).collect()}
    for segment, row in by_segment.items():
        members = [s for s in scores if s["segment"] == segment]
        assert row["customers"] == len(members)
        assert math.isclose(row["clv"], sum(s["clv"] for s in members), rel_tol=1e-9)
    for t, column in ((1, "expected_purc_1_week"), (4, "expected_purc_1_month"), (12, "expected_purc_3_month")):
        assert totals[t]["customers"] == len(scores)
        assert math.isclose(sum(r[column] for r in by_segment.values()), totals[t]["expected_purchases"], rel_tol=1e-9)
        assert math.isclose(totals[t]["expected_purchases"], sum(s[column] for s in scores), rel_tol=1e-9)
