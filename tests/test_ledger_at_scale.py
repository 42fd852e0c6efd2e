"""Ledger jobs move lines as little as they can: one shuffle, no sort for quarantine, values counted once."""

from __future__ import annotations

import pytest

from customer_value.operators import cleaning, ingest, profiling
from customer_value.plans.ledger_jobs import value_counts_by_step
from tests.compare import assert_same_rows
from tests.ledger_rows import ledger_lines


@pytest.fixture(scope="module")
def lines(spark):
    return ledger_lines(spark)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_ingest_shuffles_lines_once(lines):
    assert shuffles(ingest.drop_copies(ingest._by_time(lines))) == 1


def test_merge_shuffles_batch_and_ledger_once(lines):
    fresh = ingest.lines_not_held(lines, lines.where("line_no = 1"))
    assert shuffles(fresh) == 1
    assert_same_rows(fresh.collect(), ingest.drop_copies(lines.where("line_no > 1")).collect())


def test_quarantine_is_a_table_of_its_own(spark, lines, tmp_path):
    clean, rejected = cleaning.write_clean_and_quarantine(lines, str(tmp_path / "outcomes"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "outcomes" / "quarantine")).collect(), rejected.collect())
    assert_same_rows(rejected.collect(), cleaning.quarantine_invalid_lines(lines).collect())
    assert_same_rows(clean.unionByName(rejected.drop("reason")).collect(), lines.collect())


def test_profile_of_counted_values_equals_profile_of_lines(lines):
    values = value_counts_by_step(lines)
    assert values.count() == values.select("column", "value", "passed").distinct().count() < lines.count()
    prices = values.where("column = 'price'").withColumnRenamed("value", "price")
    assert_same_rows(profiling.profile(prices, ["price"], weight="n").collect(), profiling.profile(lines, ["price"]).collect())


def test_profile_of_counted_values_when_few(spark):
    few = spark.createDataFrame([(1.0, None, 1), (1.0, 5.0, 1)], "none_left double, one double, n long").where("n = 1")
    few = few.selectExpr("if(none_left > 1, none_left, null) AS none_left", "one", "n")
    assert_same_rows(
        profiling.profile(few, ["none_left", "one"], weight="n").collect(), profiling.profile(few, ["none_left", "one"]).collect()
    )
