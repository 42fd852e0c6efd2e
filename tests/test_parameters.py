"""Reports with other parameters than the defaults, stored customer tables, and moves between segments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from customer_value.operators.purchase_model import PurchaseParams
from customer_value.operators.spend_model import SpendParams
from customer_value.plans import migration, model_jobs
from customer_value.plans.customer_tables import attach_scores, write_by_customer
from customer_value.plans.inputs import invoice_lines
from customer_value.plans.scoring import scores_at
from tests.test_reports import folder, same

__all__ = ["folder"]
GIVEN = {"purchase": PurchaseParams(2.0, 30.0, 0.8, 3.0), "spend": SpendParams(3.0, 1.5, 10.0), "months": 5, "as_of": dt.datetime(2012, 1, 1)}


def test_reports_pass_all_parameters_on(spark, folder):
    scores = model_jobs.score_with_fixed_parameters_job(spark, folder, **GIVEN).toPandas()
    default = model_jobs.score_with_fixed_parameters_job(spark, folder).toPandas()
    assert abs(scores.clv.sum() / default.clv.sum() - 1) > 0.01
    same(model_jobs.value_segments_job(spark, folder, **GIVEN).toPandas(), scores[["customer_id", "clv", "segment"]], "customer_id")
    same(model_jobs.attach_scores_job(spark, folder, **GIVEN).toPandas(), scores[["customer_id", "tenure", "clv"]], "customer_id")
    for job, column in ((model_jobs.top_expected_spend_job, "expected_average_profit"), (model_jobs.top_lifetime_value_job, "clv")):
        want = scores.sort_values([column, "customer_id"], ascending=[False, True]).head(7)
        assert [r.customer_id for r in job(spark, folder, k=7, **GIVEN).orderBy("rank").collect()] == want.customer_id.tolist()
    sums = scores.groupby("segment").clv.sum().reset_index()
    same(model_jobs.forecast_by_segment_job(spark, folder, **GIVEN).toPandas(), sums, "segment")
    same(model_jobs.segment_summary_job(spark, folder, **GIVEN).toPandas(), sums.rename(columns={"clv": "clv_sum"}), "segment")
    assert model_jobs.forecast_by_channel_job(spark, folder, **GIVEN).agg(F.sum("clv")).first()[0] == pytest.approx(scores.clv.sum())


def test_fitted_reports_take_a_date_and_an_output(spark, folder, tmp_path):
    date = {"as_of": dt.datetime(2012, 1, 1), "months": 1}
    exported = model_jobs.export_customer_scores_job(spark, folder, str(tmp_path / "out"), **date).toPandas()
    assert exported.tenure.min() >= 3 and (tmp_path / "out" / "_SUCCESS").exists()
    report = model_jobs.segment_valuation_report_job(spark, folder, **date).toPandas()
    same(report, exported.groupby("segment").clv.sum().reset_index().rename(columns={"clv": "clv_sum"}), "segment")


def test_stored_scores_join_without_moving_rows(spark, tmp_path):
    summary = spark.range(1000).select(F.col("id").alias("customer_id"), F.rand(1).alias("recency"))
    write_by_customer(summary, "kept_summary", str(tmp_path / "a"), 4)
    write_by_customer(summary.where("customer_id % 3 > 0").withColumn("clv", F.col("customer_id") * 1.5), "kept_values", str(tmp_path / "b"), 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = attach_scores(spark.table("kept_summary"), spark.table("kept_values"))
        rows = joined.collect()
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.customer_id, r.clv) for r in rows) == [(i, i * 1.5 if i % 3 else None) for i in range(1000)]


def test_segment_migration(spark, folder, tmp_path):
    moves = migration.segment_migration_job(spark, folder, output=str(tmp_path / "moves")).toPandas()
    lines = invoice_lines(spark, folder)
    for date, when in ((migration.DEFAULT_FROM_DATE, "before"), (dt.datetime(2011, 12, 11), "after")):
        scores = scores_at(lines, date).toPandas()
        there = moves[moves[f"clv_{when}"].notna()]
        same(there, scores[["customer_id", "segment", "clv"]].rename(columns={"segment": f"segment_{when}", "clv": f"clv_{when}"}), "customer_id")
    table = spark.read.parquet(str(tmp_path / "moves" / "segments")).toPandas()
    assert table.customers.sum() == len(moves) and table.segment_before.isna().any()
    assert len(table) == len(moves[["segment_before", "segment_after"]].drop_duplicates())
    with pytest.raises(ValueError, match="later"):
        migration.segment_migration(lines, dt.datetime(2011, 12, 11), dt.datetime(2011, 6, 1))
