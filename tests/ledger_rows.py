"""Invented ledger lines for tests, a few of them delivered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from customer_value.sources.ledger import LINE_COLUMNS

COLUMNS = {
    "invoice": "concat(if(id % 36 < 4, 'C', ''), 1000 + id div 4)",
    "line_no": "int(id % 4 + 1)",
    "stock_code": "concat('P', id % 11)",
    "description": "if(id % 13 = 0, null, concat('item ', id % 11))",
    "quantity": "double(id % 7 - 1)",
    "invoice_ts": "timestamp_ntz '2011-01-01 10:00:00' + make_dt_interval(id div 4)",
    "price": "if(id % 17 = 0, null, double(id % 5) / 4)",
    "customer_id": "10 + id div 4 % 6",
    "country": "'Spain'",
    "received_at": "timestamp_ntz '2011-01-01 10:00:00' + make_dt_interval(id div 4, 0, id % 4)",
}


def ledger_lines(spark: SparkSession) -> DataFrame:
    lines = spark.range(400).selectExpr(*[f"{e} AS {c}" for c, e in COLUMNS.items()])
    again = lines.where("line_no = 2").selectExpr(*[c for c in LINE_COLUMNS if c != "received_at"], "received_at + make_dt_interval(3) AS received_at")
    return lines.union(again)
