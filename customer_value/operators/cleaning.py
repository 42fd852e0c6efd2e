"""Line filters: complete rows, no cancellations, positive quantity and price.

Each filter is a plain predicate, so Catalyst pushes the comparisons into the
Parquet scan and the four filters fuse into one codegen stage.  NaN counts as
missing: Spark orders NaN above every number, so ``NaN > 0`` is true and each
numeric predicate carries an explicit ``isnan`` guard.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.sources.ledger import LEDGER_COLUMNS

NUMERIC_LEDGER_COLUMNS = ("quantity", "price")

# Quarantine reasons, in the order the rules are checked.
REASON_INCOMPLETE = "incomplete"
REASON_CANCELLED = "cancelled"
REASON_QUANTITY = "quantity"
REASON_PRICE = "price"


def _present(name: str) -> Column:
    c = F.col(name)
    if name in NUMERIC_LEDGER_COLUMNS:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def is_complete(columns: list[str] | tuple[str, ...] = tuple(LEDGER_COLUMNS)) -> Column:
    """True when none of ``columns`` is null (or NaN for quantity and price)."""
    return reduce(lambda a, b: a & b, [_present(c) for c in columns])


def is_not_cancelled() -> Column:
    """True unless the invoice contains an upper-case C; a null invoice passes."""
    return ~F.coalesce(F.col("invoice").contains("C"), F.lit(False))


def is_positive(name: str) -> Column:
    """True for a number above zero; null and NaN are false."""
    return F.coalesce(_positive_filter(name), F.lit(False))


def _positive_filter(name: str) -> Column:
    """``is_positive`` for a filter, where a null outcome already drops the row.

    Without the ``coalesce`` wrapper the comparison reaches the Parquet scan
    as a pushed filter, so row groups whose values are all non-positive are
    skipped.
    """
    c = F.col(name)
    return (c > 0) & ~F.isnan(c)


def drop_incomplete(lines: DataFrame) -> DataFrame:
    return lines.where(is_complete())


def drop_cancelled(lines: DataFrame) -> DataFrame:
    return lines.where(is_not_cancelled())


def positive_quantity(lines: DataFrame) -> DataFrame:
    return lines.where(_positive_filter("quantity"))


def positive_price(lines: DataFrame) -> DataFrame:
    return lines.where(_positive_filter("price"))


def is_clean() -> Column:
    """The four filters as one predicate, for ``where``: a null outcome drops the line."""
    return is_complete() & is_not_cancelled() & _positive_filter("quantity") & _positive_filter("price")


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Lines kept by all four filters; repeated and redelivered rows stay."""
    return lines.where(is_clean())


def rejection_reason() -> Column:
    """The first cleaning rule a line breaks, or null for a clean line."""
    return (
        F.when(~is_complete(), F.lit(REASON_INCOMPLETE))
        .when(~is_not_cancelled(), F.lit(REASON_CANCELLED))
        .when(~is_positive("quantity"), F.lit(REASON_QUANTITY))
        .when(~is_positive("price"), F.lit(REASON_PRICE))
    )


def quarantine_invalid_lines(lines: DataFrame) -> DataFrame:
    """Every line cleaning rejects, with the first rule it breaks as ``reason``.

    Together with :func:`clean_transactions` this partitions the input: the
    reason is null exactly for the clean lines.
    """
    return lines.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def write_clean_and_quarantine(
    lines: DataFrame, path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write clean and rejected lines as two tables under ``path``.

    Each table is filtered and written as it is read, so a task holds no more
    than the row group it writes, however many lines it has.  (A single table
    partitioned by outcome would sort all lines of a task first.)  Returns
    (clean lines, quarantined lines).
    """
    outcomes = []
    for name, kept in (("clean", clean_transactions(lines)), ("quarantine", quarantine_invalid_lines(lines))):
        table = os.path.join(path, name)
        kept.write.mode(mode).parquet(table)
        outcomes.append(lines.sparkSession.read.schema(kept.schema).parquet(table))
    return tuple(outcomes)


CLEANING_STEPS = (
    (0, "input", None),
    (1, "complete", is_complete),
    (2, "not_cancelled", is_not_cancelled),
    (3, "positive_quantity", lambda: is_positive("quantity")),
    (4, "positive_price", lambda: is_positive("price")),
)


def steps_passed() -> Column:
    """How many of the four filters, in order, a line passes before the first failure."""
    return (
        F.when(~is_complete(), F.lit(0))
        .when(~is_not_cancelled(), F.lit(1))
        .when(~is_positive("quantity"), F.lit(2))
        .when(~is_positive("price"), F.lit(3))
        .otherwise(F.lit(4))
    )


def cleaning_counts(lines: DataFrame, fences: dict) -> DataFrame:
    """(step, name, rows, customers) for each cleaning step and the two capping counts.

    Steps 0-4 count the lines left after each filter in order; steps 5 and 6
    count clean lines whose quantity or price the fences change.  Lines first
    combine per customer (map-side), so the distinct-customer counts need no
    second distinct pass and a dominant customer costs one row per task.
    """
    q, p = fences["quantity"], fences["price"]
    staged = lines.select(
        "customer_id",
        steps_passed().alias("stage"),
        F.col("quantity"),
        F.col("price"),
    )
    clean = F.col("stage") == 4
    q_capped = clean & ((F.col("quantity") < F.lit(q.lower)) | (F.col("quantity") > F.lit(q.upper)))
    p_capped = clean & ((F.col("price") < F.lit(p.lower)) | (F.col("price") > F.lit(p.upper)))
    conditions = [F.col("stage") >= k for k in range(5)] + [q_capped, p_capped]
    per_customer = staged.groupBy("customer_id").agg(
        *[F.count_if(cond).alias(f"c{k}") for k, cond in enumerate(conditions)]
    )
    totals = per_customer.agg(
        *[F.sum(f"c{k}").alias(f"rows{k}") for k in range(7)],
        *[
            F.count_if(F.col("customer_id").isNotNull() & (F.col(f"c{k}") > 0)).alias(f"cust{k}")
            for k in range(7)
        ],
    )
    names = [name for _, name, _ in CLEANING_STEPS] + ["quantity_capped", "price_capped"]
    rows = F.array(
        *[
            F.struct(
                F.lit(k).cast("int").alias("step"),
                F.lit(name).alias("name"),
                F.coalesce(F.col(f"rows{k}"), F.lit(0)).cast("bigint").alias("rows"),
                F.col(f"cust{k}").cast("bigint").alias("customers"),
            )
            for k, name in enumerate(names)
        ]
    )
    return totals.select(F.inline(rows))
