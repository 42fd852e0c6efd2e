"""Scoring and report jobs against values worked out in pandas and plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from customer_value.operators.optimize import minimize_newton
from customer_value.operators.quantiles import approx_quantiles, exact_quantiles
from customer_value.operators.purchase_model import (
    DEFAULT_PURCHASE_PARAMS,
    PurchaseFit,
    PurchaseParams,
    expected_purchases,
    series_terms,
    with_expected_purchases,
)
from customer_value.plans import customer_jobs, holdout, ingest_jobs, ledger_jobs, model_jobs, workbook_jobs
from customer_value.plans.scoring import UnconvergedFit, score_customers, warn_if_unconverged
from customer_value.sources.ledger import read_invoice_lines
from tests.test_models import brute_clv, brute_expected, brute_segments

MEASURES = ["expected_purc_1_week", "expected_purc_1_month", "expected_purc_3_month", "clv"]


def table(name: str, folder: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def scores(spark, folder):
    return model_jobs.score_with_fixed_parameters_job(spark, folder).toPandas().sort_values("customer_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def clean():
    """Cleaned lines, by pandas: complete rows, no cancellation, positive quantity and price."""
    steps = [pd.read_parquet(table("invoice_lines"))]
    ledger = [c for c in steps[0] if c not in ("line_no", "received_at")]
    steps.append(steps[0].dropna(subset=ledger))
    steps.append(steps[1][~steps[1].invoice.str.contains("C")])
    steps.append(steps[2][steps[2].quantity > 0])
    steps.append(steps[3][steps[3].price > 0])
    return steps


def fences(lines, column):
    low, high = np.quantile(lines[column], [0.01, 0.99])
    return low - 1.5 * (high - low), high + 1.5 * (high - low)


def same(got: pd.DataFrame, want: pd.DataFrame, key):
    got, want = (x.sort_values(key).reset_index(drop=True) for x in (got, want))
    pd.testing.assert_frame_equal(got[list(want)], want, check_dtype=False, rtol=1e-9)


def test_score_customers_by_hand(spark):
    result = score_customers(read_invoice_lines(spark, table("invoice_lines")))
    p, s = result.purchase_fit.params.as_tuple(), result.spend_fit.params
    spend = (s.p, s.q, s.v)
    rows = result.scores.collect()
    assert len(rows) > 100
    for r in rows:
        x = (r.frequency, r.recency, r.tenure)
        assert [r.expected_purc_1_week, r.expected_purc_1_month, r.expected_purc_3_month] == pytest.approx([brute_expected(*x, t, *p) for t in (1, 4, 12)], rel=1e-7)
        assert r.expected_average_profit == pytest.approx(s.p * (s.v + r.frequency * r.monetary) / (s.p * r.frequency + s.q - 1))
        assert r.clv == pytest.approx(brute_clv(*x, r.monetary, p, spend), rel=1e-7)
    assert [r.segment for r in rows] == brute_segments([r.clv for r in rows])


def test_reports_add_up_the_scores(spark, folder, scores):
    got = model_jobs.segment_summary_job(spark, folder).toPandas()
    want = scores.groupby("segment").agg(n=("clv", "size"), clv_mean=("clv", "mean"), clv_sum=("clv", "sum"), monetary_mean=("monetary", "mean"), frequency_sum=("frequency", "sum")).reset_index()
    same(got, want, "segment")
    accounts = pd.read_parquet(table("account_updates"))
    accounts["channel"] = accounts.channel.str.strip(" ").str.lower()
    latest = accounts.sort_values(["updated_at", "channel"], ascending=[False, True]).drop_duplicates("customer_id")
    joined = scores.merge(latest[["customer_id", "channel"]], how="left", on="customer_id")
    want = joined.fillna({"channel": "-"}).groupby("channel").agg(customers=("clv", "size"), **{c: (c, "sum") for c in MEASURES[1:]}).reset_index()
    same(model_jobs.forecast_by_channel_job(spark, folder).toPandas().fillna({"channel": "-"}), want, "channel")


def test_rankings_are_the_sorted_heads(spark, folder, scores):
    got = model_jobs.top_expected_spend_job(spark, folder).toPandas()
    want = scores.sort_values(["expected_average_profit", "customer_id"], ascending=[False, True]).head(10)
    assert got.sort_values("rank").customer_id.tolist() == want.customer_id.tolist()
    got = model_jobs.top_expected_purchases_job(spark, folder).toPandas()
    for weeks, column in ((1, MEASURES[0]), (4, MEASURES[1])):
        want = scores.sort_values([column, "customer_id"], ascending=[False, True]).head(10)
        assert got[got.t_weeks == weeks].sort_values("rank").customer_id.tolist() == want.customer_id.tolist()


def test_forecast_columns_and_attached_values(spark, folder, scores):
    same(model_jobs.purchase_horizons_job(spark, folder).toPandas(), scores[["customer_id", "monetary", *MEASURES[:3]]], "customer_id")
    same(model_jobs.attach_scores_job(spark, folder).toPandas(), scores[["customer_id", "frequency", "clv"]], "customer_id")
    horizons = model_jobs.lifetime_value_horizons_job(spark, folder).toPandas()
    same(horizons.rename(columns={"clv_3": "clv"}), scores[["customer_id", "clv"]], "customer_id")
    assert (horizons.clv_1 < horizons.clv_3).all() and (horizons.clv_6 < horizons.clv_12).all()


def test_approximate_edges_stay_near_the_exact_ones(spark):
    for name in ("sf0.001", "sf0.01"):
        rows = model_jobs.approx_value_segments_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], name)).toPandas()
        for label, p in (("D", 0.25), ("C", 0.5), ("B", 0.75)):
            low, high = np.quantile(rows.clv, [p - 0.001, p + 0.001])
            below = rows[rows.segment.isin(list("DCB"[: "DCB".index(label) + 1]))].clv
            above = rows.clv[~rows.index.isin(below.index)]
            assert below.max() <= high and above.min() >= low


def test_approximate_fences_and_percentiles(spark, folder, clean):
    for r in ledger_jobs.approx_outlier_fences_job(spark, folder).collect():
        bounds = np.quantile(clean[4][r.column], [0.009, 0.011, 0.989, 0.991])
        assert bounds[0] <= r.q01 <= bounds[1] and bounds[2] <= r.q99 <= bounds[3]
        assert (r.lower, r.upper) == pytest.approx((r.q01 - 1.5 * (r.q99 - r.q01), r.q99 + 1.5 * (r.q99 - r.q01)))
    profile = ledger_jobs.approx_profile_percentiles_job(spark, folder).toPandas()
    assert len(profile) > 0 and profile.notna().all(axis=None)


def test_quantiles_of_few_and_of_many_values(spark):
    probs = [0.01, 0.25, 0.5, 0.99]
    for n in (1, 2, 100, 500):
        few = spark.range(n).selectExpr("double(id) x", "if(id < 1, 7D, double('NaN')) y", "double(null) z")
        got = approx_quantiles(few, ["x", "y", "z"], probs)
        assert got["x"] == pytest.approx(np.quantile(np.arange(n), probs)) and got["y"] == [7.0] * 4 and got["z"] == [None] * 4
    values = np.random.default_rng(1).lognormal(3, 2, 20_000).round(2)
    many = spark.createDataFrame(pd.DataFrame({"x": values}))
    for group, fanout in ((50, 4), (3000, 16)):  # far fewer than there are distinct values
        assert exact_quantiles(many, ["x"], probs, max_group=group, fanout=fanout)["x"] == pytest.approx(np.quantile(values, probs))


def test_cleaning_audit(spark, folder, clean):
    got = {r.step: (r.rows, r.customers) for r in ledger_jobs.cleaning_counts_job(spark, folder).collect()}
    want = [(len(x), x.customer_id.nunique()) for x in clean]
    for column in ("quantity", "price"):
        low, high = fences(clean[4], column)
        changed = clean[4][(clean[4][column] < low) | (clean[4][column] > high)]
        want.append((len(changed), changed.customer_id.nunique()))
    assert got == dict(enumerate(want))
    rows = {(r.step, r.column): r for r in ledger_jobs.cleaning_step_profile_job(spark, folder).collect()}
    for step, lines in (("raw", clean[0]), ("complete", clean[1]), ("not_cancelled", clean[2]), ("positive", clean[4]), ("capped", clean[4])):
        for column in ("quantity", "price"):
            values = lines[column].dropna()
            values = values.clip(*fences(clean[4], column)) if step == "capped" else values
            r = rows[step, column]
            assert (r["count"], r["mean"], r["std"], r["min"], r["p50"], r["max"]) == pytest.approx((len(values), values.mean(), values.std(), values.min(), values.median(), values.max()))


def test_current_accounts_keep_the_latest_change(spark, folder):
    accounts = pd.read_parquet(table("account_updates")).drop_duplicates()
    want = accounts.groupby("customer_id").agg(updated_at=("updated_at", "max"), changes=("status", "size")).reset_index()
    same(ingest_jobs.current_accounts_job(spark, folder).toPandas(), want, "customer_id")


def test_holdout_spend_is_measured_with_the_calibration_fences(spark, folder, clean):
    cutoff, as_of = pd.Timestamp(2011, 6, 1), pd.Timestamp(2011, 12, 11)
    before = clean[4][clean[4].invoice_ts < cutoff]
    after = clean[4][(clean[4].invoice_ts >= cutoff) & (clean[4].invoice_ts < as_of)]
    total = after.quantity.clip(*fences(before, "quantity")) * after.price.clip(*fences(before, "price"))
    orders = after.assign(total=total).groupby("customer_id").agg(total=("total", "sum"), holdout_purchases=("invoice", "nunique"))
    repeat = before.groupby("customer_id").invoice.nunique()
    want = orders[orders.index.isin(repeat[repeat > 1].index)].reset_index()
    want["actual"] = want.total / want.holdout_purchases
    got = holdout.holdout_spend_check_job(spark, folder).toPandas()
    same(got, want[["customer_id", "holdout_purchases", "actual"]], "customer_id")
    assert (got.predicted > 0).all()


def test_long_reports_and_exports(spark, folder):
    report = model_jobs.purchase_forecast_report_job(spark, folder).toPandas()
    values = report[report.section == "total"].set_index("metric")["value"]
    assert values["weeks_1"] < values["weeks_4"] < values["weeks_12"]
    exported = model_jobs.export_customer_scores_job(spark, folder).toPandas()
    valued = model_jobs.segment_valuation_report_job(spark, folder).toPandas()
    same(valued, exported.groupby("segment").agg(n=("clv", "size"), clv_sum=("clv", "sum")).reset_index(), "segment")
    assert len(customer_jobs.summary_profile_job(spark, folder).collect()) == 4


def test_workbook_sheet_is_scored(spark):
    rows = workbook_jobs.score_workbook_sheet_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).toPandas()
    assert rows.segment.tolist() == brute_segments(rows.clv.tolist())


def test_ingest_reports_copies(spark, tmp_path):
    from customer_value.operators.ingest import ingest_invoice_feed

    lines = pd.read_parquet(table("invoice_lines"))
    ledger, report = ingest_invoice_feed(read_invoice_lines(spark, table("invoice_lines")), str(tmp_path / "ledger"))
    kept = len(lines.drop_duplicates([c for c in lines if c != "received_at"]))
    assert (report.rows_read, report.rows_written, ledger.count()) == (len(lines), kept, kept)


def test_a_fit_that_runs_away_stops_and_is_reported():
    slope = lambda points: [(float(np.exp(x[0])) * 1e-9, np.array([np.exp(x[0]) * 1e-9])) for x in points]
    drift = lambda points: [(1.0 - 1e-12 * x[0], np.array([-1e-6])) for x in points]
    assert minimize_newton(drift, np.zeros(1), max_iter=300).iterations < 50
    assert minimize_newton(slope, np.zeros(1), max_iter=300).iterations < 50
    fit = PurchaseFit(PurchaseParams(1.0, 1.0, 1.0, 1.0), 1, False, 6, 0.0)
    with pytest.warns(UnconvergedFit, match="purchase"):
        warn_if_unconverged(purchase=fit)


def expected_by_integration(x, tx, t_age, t, r, alpha, a, b):
    """The forecast as an integral over the chance to stop, by Gauss-Legendre rules on many short pieces of its logit."""
    at, weight = np.polynomial.legendre.leggauss(20)
    log_beta = math.lgamma(a) + math.lgamma(b + x) - math.lgamma(a + b + x)
    k = t / (alpha + t_age)
    edges = np.linspace(-(60 - log_beta) / min(a, 1) - np.log1p(k), (60 - log_beta) / min(b + x, 1), 9000)
    v = (edges[:-1, None] + edges[1:, None] + np.diff(edges)[:, None] * at) / 2
    log_q, log_rest = -np.logaddexp(0, -v), -np.logaddexp(0, v)
    q = np.exp(np.maximum(log_q, -600))
    value = np.exp(a * log_q + (b + x) * log_rest - log_beta) * -np.expm1(-(r + x) * np.log1p(k * q)) / q
    stopped = a / (b + x - 1) * ((alpha + t_age) / (alpha + tx)) ** (r + x) if x else 0.0
    return float((value * weight * np.diff(edges)[:, None] / 2).sum()) / (1 + stopped)


@pytest.mark.parametrize("params", [(2.0, 0.0005, 0.6, 3.0), (7.0, 1e-5, 0.54, 4.8), (0.3, 1e-9, 1.0, 0.4), (4.0, 1e-3, 40.0, 30.0), (1.0, 0.01, 0.05, 1.0)])
def test_forecasts_for_a_small_rate_parameter(spark, params):
    p = PurchaseParams(*params)
    assert series_terms(p, 13.0) is None
    rows = [(2, 0.0, 0.0), (2, 0.0, 1 / 7), (3, 10.0, 12.0), (400, 50.0, 50.0), (0, 0.0, 5.0)]
    summary = spark.createDataFrame(rows, "frequency long, recency double, tenure double")
    got = with_expected_purchases(summary, {"week": 1.0, "quarter": 13.0}, p)
    got = got.withColumn("alone", expected_purchases(F.col("frequency"), F.col("recency"), F.col("tenure"), 13.0, p))
    for row in got.collect():
        for t, value in ((1.0, row.week), (13.0, row.quarter), (13.0, row.alone)):
            assert value == pytest.approx(expected_by_integration(*row[:3], t, *params), rel=1e-8)
    if p.a != 1.0:  # the closed form has no value there
        assert expected_by_integration(3, 10.0, 12.0, 1.0, *params) == pytest.approx(brute_expected(3, 10.0, 12.0, 1.0, *params), rel=1e-6)


def test_horizons_may_be_columns(spark):
    summary = spark.createDataFrame([(3, 10.0, 12.0, t) for t in (0.0, 1.0, 4.0)], "frequency long, recency double, tenure double, weeks double")
    rows = with_expected_purchases(summary, {"e": F.col("weeks")}, DEFAULT_PURCHASE_PARAMS, max_t=4.0).collect()
    assert [r.e for r in rows] == pytest.approx([brute_expected(3, 10.0, 12.0, r.weeks, *DEFAULT_PURCHASE_PARAMS.as_tuple()) for r in rows], rel=1e-9)
