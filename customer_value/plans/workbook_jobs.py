"""Jobs that start from spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from customer_value.operators.summary import DEFAULT_AS_OF
from customer_value.plans.inputs import workbook_files
from customer_value.plans.scoring import score_customers
from customer_value.session import work_path
from customer_value.sources.scores_csv import read_scores_csv, write_scores_csv
from customer_value.sources.workbooks import DEFAULT_SHEET, read_workbooks


def ingest_workbooks_job(spark: SparkSession, folder: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    return read_workbooks(workbook_files(spark, folder), sheet)


def score_workbook_sheet(
    spark: SparkSession, folder: str, output: str, sheet: str = DEFAULT_SHEET, as_of=DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Read ``sheet`` of every workbook, score repeat customers, write CSV to ``output``."""
    lines = read_workbooks(workbook_files(spark, folder), sheet)
    scores = score_customers(lines, as_of, months).scores
    write_scores_csv(scores, output)
    return read_scores_csv(spark, output)


def score_workbook_sheet_job(
    spark: SparkSession, folder: str, output: str | None = None, sheet: str = DEFAULT_SHEET, as_of=DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Score to ``output``, by default a new folder under the session's checkpoint folder."""
    return score_workbook_sheet(spark, folder, output or work_path(spark, "workbook-scores"), sheet, as_of, months)
