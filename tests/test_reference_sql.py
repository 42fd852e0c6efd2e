"""Spark jobs against their reference SQL, run in DuckDB over the same Parquet files.

Runs on the sf0.01 tables and on the small "odd" copy, which carries nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from customer_value.plans import cohorts, customer_jobs, holdout, ingest_jobs, ledger_jobs, model_jobs, sales_reports
from customer_value.plans import reference_sql as sql
from tests.compare import assert_same_rows

CASES = {
    "scan_transactions": (ledger_jobs.scan_transactions_job, sql.LEDGER_COLUMNS_SQL, None),
    "drop_incomplete": (ledger_jobs.drop_incomplete_job, sql.INCOMPLETE_DROPPED_SQL, None),
    "drop_cancelled": (ledger_jobs.drop_cancelled_job, sql.CANCELLED_DROPPED_SQL, None),
    "positive_quantity": (ledger_jobs.positive_quantity_job, sql.POSITIVE_QUANTITY_SQL, None),
    "positive_price": (ledger_jobs.positive_price_job, sql.POSITIVE_PRICE_SQL, None),
    "clean_transactions": (ledger_jobs.clean_transactions_job, sql.CLEAN_LINES_SQL, None),
    "quarantine_invalid_lines": (ledger_jobs.quarantine_invalid_lines_job, sql.REJECTED_LINES_SQL, None),
    "repeat_customers": (customer_jobs.repeat_customers_job, sql.REPEAT_CUSTOMER_FREQUENCY_SQL, 1),
    "exact_quantiles": (ledger_jobs.exact_quantiles_job, sql.CLEAN_QUANTILES_SQL, 2),
    "outlier_fences": (ledger_jobs.outlier_fences_job, sql.OUTLIER_FENCES_SQL, 1),
    "cap_outliers": (ledger_jobs.cap_outliers_job, sql.CAPPED_LINES_SQL, None),
    "line_total": (ledger_jobs.line_total_job, sql.LINE_TOTALS_SQL, None),
    "elapsed_days": (ledger_jobs.elapsed_days_job, sql.DAYS_TO_AS_OF_SQL, None),
    "customer_recency": (customer_jobs.customer_recency_job, sql.CUSTOMER_RECENCY_SQL, 1),
    "customer_tenure": (customer_jobs.customer_tenure_job, sql.CUSTOMER_TENURE_SQL, 1),
    "customer_frequency": (customer_jobs.customer_frequency_job, sql.CUSTOMER_FREQUENCY_SQL, 1),
    "customer_spend": (customer_jobs.customer_spend_job, sql.CUSTOMER_SPEND_SQL, 1),
    "days_to_weeks": (customer_jobs.days_to_weeks_job, sql.DAYS_AND_WEEKS_SQL, 1),
    "average_order_value": (customer_jobs.average_order_value_job, sql.AVERAGE_ORDER_VALUE_SQL, 1),
    "customer_summary": (customer_jobs.customer_summary_job, sql.CUSTOMER_SUMMARY_SQL, 1),
    "preview": (customer_jobs.preview_job, sql.SUMMARY_PREVIEW_SQL, 1),
    "top_average_order_value": (customer_jobs.top_average_order_value_job, sql.TOP_AVERAGE_ORDER_VALUE_SQL, 1),
    "formula_lifetime_value": (customer_jobs.formula_lifetime_value_job, sql.FORMULA_LIFETIME_VALUE_SQL, 1),
    "null_counts": (ledger_jobs.null_counts_job, sql.NULL_COUNTS_SQL, 1),
    "profile_numeric": (ledger_jobs.profile_numeric_job, sql.PROFILE_NUMERIC_SQL, 1),
    "summary_profile": (customer_jobs.summary_profile_job, sql.SUMMARY_PROFILE_SQL, 1),
    "profile_percentiles": (ledger_jobs.profile_percentiles_job, sql.PROFILE_PERCENTILES_SQL, 2),
    "ingest_invoice_feed": (ingest_jobs.ingest_invoice_feed_job, sql.LEDGER_WITHOUT_COPIES_SQL, None),
    "merge_invoice_batch": (ingest_jobs.merge_invoice_batch_job, sql.LEDGER_WITHOUT_COPIES_SQL, None),
    "calibration_holdout_split": (holdout.calibration_holdout_split_job, sql.CALIBRATION_HOLDOUT_SQL, 1),
    "probability_alive": (model_jobs.probability_alive_job, sql.PROBABILITY_ALIVE_SQL, 1),
    "purchase_log_likelihood": (model_jobs.purchase_log_likelihood_job, sql.PURCHASE_LOG_LIKELIHOOD_SQL, None),
    "spend_log_likelihood": (model_jobs.spend_log_likelihood_job, sql.SPEND_LOG_LIKELIHOOD_SQL, None),
    "expected_spend": (model_jobs.expected_spend_job, sql.EXPECTED_SPEND_SQL, 1),
    "revenue_by_channel": (sales_reports.revenue_by_channel_job, sql.REVENUE_BY_CHANNEL_SQL, 2),
    "customer_cohorts": (cohorts.customer_cohorts_job, sql.CUSTOMER_COHORTS_SQL, 1),
    "cohort_retention": (cohorts.cohort_retention_job, sql.COHORT_RETENTION_SQL, 2),
    "frequency_fit_table": (model_jobs.frequency_fit_table_job, sql.FREQUENCY_FIT_TABLE_SQL, 1),
}


def duckdb_rows(folder: str, query: str):
    con = duckdb.connect()
    for table in ("invoice_lines", "account_updates", "workbooks"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(query).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    job, query, keys = CASES[name]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    result = job(spark, folder)
    expected = duckdb_rows(folder, query)
    assert len(result.columns) == len(expected[0]) if expected else True
    assert_same_rows(result.collect(), expected, rel=1e-9, key_columns=keys)
