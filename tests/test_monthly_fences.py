"""Fences kept month by month, against quantiles of all lines so far."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from customer_value.operators.monthly_fences import MonthOutOfOrder, add_months, read_fences
from customer_value.plans.ingest_jobs import monthly_outlier_fences_job
from customer_value.plans.inputs import invoice_lines
from customer_value.plans.ledger_jobs import clean_transactions_job


def check(fences: pd.DataFrame, clean: pd.DataFrame) -> None:
    months = clean.received_at.dt.to_period("M").dt.to_timestamp()
    assert sorted(map(str, fences.month)) == sorted(2 * [str(m.date()) for m in months.unique()])
    for row in fences.itertuples():
        values = clean[months <= pd.Timestamp(row.month)][row.column]
        low = np.quantile(values, [0.009, 0.011, 0.989, 0.991])
        assert row.lines == len(values)
        assert low[0] <= row.q01 <= low[1] and low[2] <= row.q99 <= low[3], row
        spread = 1.5 * (row.q99 - row.q01)
        assert (row.lower, row.upper) == pytest.approx((row.q01 - spread, row.q99 + spread))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_fences_after_every_month(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    fences = monthly_outlier_fences_job(spark, folder).toPandas()
    check(fences, clean_transactions_job(spark, folder).toPandas())


def test_months_come_once_and_in_order(spark, tmp_path):
    lines = invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    received, path = F.col("received_at"), str(tmp_path / "fences")
    early, late = lines.where(received < "2010-06-01"), lines.where((received >= "2010-06-01") & (received < "2010-08-01"))
    add_months(early, path)
    before = sorted(read_fences(spark, path).collect())
    add_months(late, path)
    after = sorted(read_fences(spark, path).collect())
    assert [r for r in after if r.month < dt.date(2010, 6, 1)] == before and len(after) == len(before) + 4
    add_months(late, path)
    add_months(lines.where("false"), path)
    assert sorted(read_fences(spark, path).collect()) == after
    with pytest.raises(MonthOutOfOrder):
        add_months(lines.where(received < "2010-08-01").withColumn("received_at", received - F.expr("interval 2 years")), path)


def test_many_small_months_and_very_large_ones(spark, tmp_path):
    draw = np.random.default_rng(8)  # made-up lines: few in most months, very many in one
    sizes = [*draw.integers(1, 9, 30), 300_000, 3]
    month = np.repeat(np.arange(len(sizes)), sizes)
    received = pd.Timestamp(2001, 1, 15) + pd.to_timedelta(month * 30.5, unit="D")
    received = pd.Series(received).dt.to_period("M").dt.to_timestamp() + pd.Timedelta(days=3)
    made = pd.DataFrame({"quantity": draw.exponential(10, len(month)) + 0.01, "price": np.round(draw.gamma(0.3, 9, len(month)), 1) + 0.1, "received_at": received})
    lines = spark.createDataFrame(made).selectExpr(
        "*", "'1' invoice", "'A' stock_code", "'thing' description", "cast(received_at as timestamp_ntz) invoice_ts", "1L customer_id", "'UK' country"
    )
    add_months(lines, str(tmp_path / "fences"))
    check(read_fences(spark, str(tmp_path / "fences")).toPandas(), made)
