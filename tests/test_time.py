"""Elapsed time across clock changes, and the lateness rule of the streaming feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from customer_value.functions.time import elapsed_days, epoch_micros
from customer_value.operators.summary import customer_history, summary_from_history
from customer_value.streaming.jobs import arrival_subtotals, without_late

TIMES = "a timestamp_ntz, b timestamp_ntz"


@pytest.fixture(params=["UTC", "Europe/London", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_do_not_depend_on_the_time_zone(spark, zone):
    start = dt.datetime(2011, 3, 27, 1, 30)
    ends = [dt.datetime(2011, 3, 28, 1, 45), dt.datetime(2011, 3, 28, 1, 15), dt.datetime(2011, 3, 26, 1, 30), dt.datetime(2011, 3, 26, 1, 0), dt.datetime(2013, 1, 1)]
    rows = spark.createDataFrame([(start, e) for e in ends], TIMES)
    got = rows.select(elapsed_days(F.col("a"), F.col("b")), epoch_micros(F.col("b"))).collect()
    epoch, day = dt.datetime(1970, 1, 1), dt.timedelta(days=1)
    assert [tuple(r) for r in got] == [((e - start) // day, (e - epoch) // dt.timedelta(microseconds=1)) for e in ends]


def test_summary_does_not_depend_on_the_time_zone(spark, zone):
    lines = [(1, "1", dt.datetime(2011, 3, 27, 1, 30), 2.0), (1, "2", dt.datetime(2011, 3, 28, 1, 45), 4.0)]
    priced = spark.createDataFrame(lines, "customer_id long, invoice string, invoice_ts timestamp_ntz, total_price double")
    row = summary_from_history(customer_history(priced), dt.datetime(2011, 4, 3, 1, 30)).first()
    assert (row.recency, row.tenure, row.frequency, row.monetary) == (1 / 7, 1.0, 2, 3.0)


def feed(spark, rows):
    times = [(dt.datetime(2011, 1, 1 + d, h), dt.datetime(2011, 2, r)) for d, h, r in rows]
    lines = spark.createDataFrame(times, "invoice_ts timestamp_ntz, received_at timestamp_ntz")
    return lines.selectExpr(
        "*", "'1' invoice", "'A' stock_code", "'thing' description", "1D quantity", "2D price", "1L customer_id", "'UK' country"
    )


def on_time(subtotals, **allowance):
    kept = without_late(subtotals, **allowance).where("lines > 0").groupBy("received_at", "invoice_ts").agg(F.sum("lines").alias("n"), F.sum("revenue").alias("revenue"))
    assert all(r.revenue == 2 * r.n for r in kept.collect())
    return sorted((r.received_at.day, r.invoice_ts.day - 1, r.n) for r in kept.collect())


def test_lateness_does_not_depend_on_where_batches_are_cut(spark, zone):
    rows = [(0, 0, 1), (20, 0, 2), (2, 0, 2), (3, 0, 2), (21, 0, 3), (4, 0, 3), (15, 0, 3)]
    whole = on_time(arrival_subtotals(feed(spark, rows)))
    assert whole == sorted((r, d, 1) for d, _, r in rows if (d, r) != (4, 3))
    for cut in range(1, len(rows)):
        first, second = feed(spark, rows[:cut]), feed(spark, rows[cut:])
        assert on_time(arrival_subtotals(first).unionByName(arrival_subtotals(second))) == whole


def test_allowance_in_hours(spark):
    rows = arrival_subtotals(feed(spark, [(5, 20, 1), (5, 9, 2), (5, 7, 3)]))
    assert [r for r, _, _ in on_time(rows, allowance=dt.timedelta(hours=12))] == [1, 2]


def test_lines_that_cleaning_drops_still_show_how_late_others_are(spark):
    lines = feed(spark, [(20, 0, 1), (2, 0, 2)]).withColumn("quantity", F.when(F.dayofmonth("received_at") == 1, -1.0).otherwise(1.0))
    assert on_time(arrival_subtotals(lines)) == []
    assert on_time(arrival_subtotals(lines.where("quantity > 0"))) == [(2, 2, 1)]
