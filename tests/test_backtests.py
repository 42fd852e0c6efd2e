"""Saved models, the weekly backtest and cohorts, against values worked out in pandas and plain Python."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from customer_value.operators.saved_models import load_models, models_frame
from customer_value.operators import purchase_model, spend_model
from customer_value.plans import cohorts, customer_jobs, holdout, model_jobs, sales_reports, saved_scoring
from customer_value.plans.inputs import invoice_lines
from customer_value.plans.scoring import scores_at
from tests.compare import assert_same_rows
from tests.test_models import brute_expected, brute_segments
from tests.test_reports import clean, fences, folder, same

__all__ = ["clean", "folder"]
CUTOFF, AS_OF = pd.Timestamp(2011, 6, 1), pd.Timestamp(2011, 12, 11)


@pytest.fixture(scope="module")
def calibration(spark, folder):
    return holdout.calibration_holdout_split_job(spark, folder).toPandas()


def test_scores_from_saved_models(spark, folder, tmp_path, monkeypatch):
    path = str(tmp_path / "models")
    scores = saved_scoring.score_with_saved_models_job(spark, folder, models=path).toPandas()
    models = load_models(spark, path)
    assert models.fitted_at == dt.datetime(2011, 6, 1) and models.purchase.converged and models.spend.converged
    assert load_models(spark, path) == models and models_frame(spark, models).collect() == spark.read.parquet(path).collect()

    def no_fit(*_, **__):
        raise AssertionError("scoring from saved models must not fit")

    for module in (purchase_model, spend_model):
        monkeypatch.setattr(module, "minimize_newton", no_fit)
    again = saved_scoring.score_with_saved_models(invoice_lines(spark, folder), path).toPandas()
    pd.testing.assert_frame_equal(*(x.sort_values("customer_id").reset_index(drop=True) for x in (scores, again)))
    given = model_jobs.score_with_fixed_parameters_job(spark, folder, models.purchase.params, models.spend.params).toPandas()
    same(scores, given, "customer_id")
    first = spark.read.parquet(f"{folder}/invoice_lines.parquet").groupBy("customer_id").agg({"invoice_ts": "min"}).toPandas().set_index("customer_id")
    assert (first.loc[scores.customer_id].iloc[:, 0] >= CUTOFF).any()  # customers who came after the fit
    assert scores.segment.tolist() == brute_segments(scores.clv.tolist())


def test_saved_models_are_fitted_on_the_history_before_their_date(spark, folder, calibration, tmp_path):
    models = saved_scoring.fit_models(invoice_lines(spark, folder))
    table = spark.createDataFrame(calibration[["customer_id", "recency", "tenure", "frequency", "monetary"]])
    for fit, want in ((models.purchase, purchase_model.fit_purchase_model(table)), (models.spend, spend_model.fit_spend_model(table))):
        assert fit.customers == len(calibration) and fit.params.as_tuple() == pytest.approx(want.params.as_tuple(), rel=1e-5)


def test_saved_models_refuse_what_makes_no_sense(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        saved_scoring.score_with_saved_models_job(spark, folder, fit_date=dt.datetime(2001, 1, 1))
    with pytest.raises(ValueError, match="before fit_date"):
        saved_scoring.score_with_saved_models_job(spark, folder, as_of=dt.datetime(2011, 5, 1))


def test_weekly_backtest(spark, folder, clean, calibration):
    got = holdout.weekly_forecast_backtest_job(spark, folder).toPandas().sort_values("week").reset_index(drop=True)
    assert got.week.tolist() == [*range(1, 28)] and got.week_end.iloc[-1] == CUTOFF + pd.Timedelta(weeks=27)
    after = clean[4][(clean[4].invoice_ts >= CUTOFF) & clean[4].customer_id.isin(calibration.customer_id)]
    for row in got.itertuples():
        assert row.actual == len(after[after.invoice_ts < row.week_end][["customer_id", "invoice"]].drop_duplicates())
    table = spark.createDataFrame(calibration[["customer_id", "recency", "tenure", "frequency", "monetary"]])
    params = purchase_model.fit_purchase_model(table).params.as_tuple()
    for week in (1, 13, 27):
        want = sum(brute_expected(c.frequency, c.recency, c.tenure, week, *params) for c in calibration.itertuples())
        assert got.predicted[week - 1] == pytest.approx(want, rel=1e-4)


def test_weekly_backtest_of_other_dates(spark, folder):
    run = lambda *dates: holdout.weekly_forecast_backtest_job(spark, folder, *dates).collect()
    assert len(run(dt.datetime(2011, 10, 1, 12), dt.datetime(2011, 10, 22, 11))) == 2
    assert run(dt.datetime(2011, 10, 1), dt.datetime(2011, 10, 7)) == []


def test_cohorts_add_up_to_the_customer_measures(spark, folder):
    table, kept = cohorts.customer_cohorts_job(spark, folder).toPandas(), cohorts.cohort_retention_job(spark, folder).toPandas()
    spend = customer_jobs.customer_spend_job(spark, folder).toPandas()
    assert table.customers.sum() == len(spend) and table.revenue.sum() == pytest.approx(spend.total_spend.sum())
    assert table.repeat_customers.sum() == customer_jobs.customer_summary_job(spark, folder).count()
    assert (kept.retention[kept.months_since == 0] == 1).all() and (kept.retention <= 1).all() and (kept.active_customers > 0).all()
    assert_same_rows(kept.groupby("cohort_month").revenue.sum().reset_index().values.tolist(), table[["cohort_month", "revenue"]].values.tolist(), key_columns=1)


def test_cohort_months_are_calendar_months(spark):
    rows = [(1, "a", "2010-12-31 23:59:00", 1.0), (1, "b", "2011-01-01 00:00:00", 2.0), (1, "b", "2011-02-01 00:00:00", 4.0), (2, "c", "2010-12-01 00:00:00", 8.0)]
    priced = spark.createDataFrame(rows, "customer_id long, invoice string, at string, total_price double").selectExpr("*", "cast(at as timestamp_ntz) invoice_ts")
    month = dt.date(2010, 12, 1)
    assert [tuple(r) for r in cohorts.customer_cohorts(priced).collect()] == [(month, 2, 1, 15.0, 7.0)]
    assert sorted(map(tuple, cohorts.cohort_retention(priced).collect())) == [(month, 0, 2, 2, 1.0, 9.0), (month, 1, 2, 1, 0.5, 2.0), (month, 2, 2, 1, 0.5, 4.0)]


def test_lifetime_values_against_later_revenue(spark, folder, clean, tmp_path):
    got = holdout.lifetime_value_backtest_job(spark, folder, months=4, output=str(tmp_path / "out")).toPandas()
    before, after = clean[4][clean[4].invoice_ts < CUTOFF], clean[4][clean[4].invoice_ts >= CUTOFF]
    month = (after.invoice_ts - CUTOFF) // pd.Timedelta(seconds=2_627_856) + 1
    spent = after.quantity.clip(*fences(before, "quantity")) * after.price.clip(*fences(before, "price")) / 1.01**month
    want = spent[month <= 4].groupby(after.customer_id).sum().reindex(got.customer_id, fill_value=0.0)
    assert got.actual.tolist() == pytest.approx(want.tolist()) and (got.actual == 0).any()
    same(got, scores_at(invoice_lines(spark, folder), CUTOFF, 4).toPandas()[["customer_id", "segment", "clv"]], "customer_id")
    totals = spark.read.parquet(str(tmp_path / "out" / "segments")).toPandas()
    same(totals, got.groupby("segment")[["clv", "actual"]].sum().reset_index(), "segment")


def test_products_by_segment(spark, folder, clean):
    got = sales_reports.segment_products_job(spark, folder).toPandas()
    scores = model_jobs.score_with_fixed_parameters_job(spark, folder).toPandas()
    lines = clean[4].merge(scores[["customer_id", "segment"]], on="customer_id")
    lines["revenue"] = lines.quantity.clip(*fences(clean[4], "quantity")) * lines.price.clip(*fences(clean[4], "price"))
    want = lines.groupby(["segment", "stock_code"]).agg(customers=("customer_id", "nunique"), revenue=("revenue", "sum")).reset_index()
    want["share"] = want.revenue / want.groupby("segment").revenue.transform("sum")
    want["lift"] = want.share / (want.groupby("stock_code").revenue.transform("sum") / want.revenue.sum())
    same(got, want, ["segment", "stock_code"])
    assert got.revenue.sum() == pytest.approx((scores.frequency * scores.monetary).sum())
    assert set(zip(got.stock_code, got.description)) <= set(zip(lines.stock_code, lines.description))
