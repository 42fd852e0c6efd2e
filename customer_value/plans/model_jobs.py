"""Jobs over the model input: likelihoods, fits, forecasts, value and segments.

Jobs named for fixed parameters take the purchase and spend parameters as
arguments (defaults below); the scoring jobs fit both models from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators import purchase_model, spend_model
from customer_value.operators.purchase_model import DEFAULT_PURCHASE_PARAMS, PurchaseParams
from customer_value.operators.spend_model import DEFAULT_SPEND_PARAMS, SpendParams
from customer_value.operators.summary import DEFAULT_AS_OF, customer_summary
from customer_value.operators.value import (
    approx_segment_edges,
    segment_label,
    with_lifetime_value,
)
from customer_value.plans.customer_jobs import ranked
from customer_value.plans.inputs import account_updates, invoice_lines
from customer_value.plans.customer_tables import attach_scores, new_table_name, write_by_customer
from customer_value.plans.scoring import (
    PURCHASE_HORIZONS,
    SCORE_COLUMNS,
    checkpointed_summary,
    score_customers,
    score_with_parameters,
)
from customer_value.operators.accounts import current_channel
from customer_value.session import work_path
from customer_value.sources.scores_csv import read_scores_csv, write_scores_csv

SCORED_MEASURES = [c for c in SCORE_COLUMNS if c not in ("customer_id", "segment")]


def _summary(spark, folder, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_summary(invoice_lines(spark, folder), as_of)


def purchase_log_likelihood_job(
    spark: SparkSession, folder: str, params: PurchaseParams = DEFAULT_PURCHASE_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return purchase_model.purchase_log_likelihood(_summary(spark, folder, as_of), params)


def spend_log_likelihood_job(
    spark: SparkSession, folder: str, params: SpendParams = DEFAULT_SPEND_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return spend_model.spend_log_likelihood(_summary(spark, folder, as_of), params)


def fit_purchase_model_job(spark: SparkSession, folder: str, penalty: float = 0.001, as_of=DEFAULT_AS_OF) -> DataFrame:
    summary = checkpointed_summary(invoice_lines(spark, folder), as_of)
    return purchase_model.fit_frame(spark, purchase_model.fit_purchase_model(summary, penalty))


def fit_spend_model_job(spark: SparkSession, folder: str, penalty: float = 0.01, as_of=DEFAULT_AS_OF) -> DataFrame:
    summary = checkpointed_summary(invoice_lines(spark, folder), as_of)
    return spend_model.fit_frame(spark, spend_model.fit_spend_model(summary, penalty))


def expected_purchases_job(
    spark: SparkSession, folder: str, t: float = 1.0, params: PurchaseParams = DEFAULT_PURCHASE_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    summary = _summary(spark, folder, as_of)
    e = purchase_model.expected_purchases(F.col("frequency"), F.col("recency"), F.col("tenure"), t, params)
    return summary.select("customer_id", e.alias("expected_purchases"))


def probability_alive_job(
    spark: SparkSession, folder: str, params: PurchaseParams = DEFAULT_PURCHASE_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    summary = _summary(spark, folder, as_of)
    alive = purchase_model.probability_alive(F.col("frequency"), F.col("recency"), F.col("tenure"), params)
    return summary.select("customer_id", alive.alias("alive"))


def purchase_horizons_job(
    spark: SparkSession, folder: str, params: PurchaseParams = DEFAULT_PURCHASE_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return purchase_model.with_expected_purchases(_summary(spark, folder, as_of), PURCHASE_HORIZONS, params)


def total_expected_purchases_job(
    spark: SparkSession, folder: str, params: PurchaseParams = DEFAULT_PURCHASE_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Company-wide expected purchases at 1, 4 and 12 weeks, in one aggregate."""
    horizons = {f"t{int(t)}": t for t in PURCHASE_HORIZONS.values()}
    forecasts = purchase_model.with_expected_purchases(_summary(spark, folder, as_of), horizons, params)
    totals = forecasts.agg(F.count("*").alias("n"), *[F.sum(k).alias(k) for k in horizons])
    rows = F.array(
        *[
            F.struct(
                F.lit(int(t)).alias("t_weeks"),
                F.col("n").cast("bigint").alias("customers"),
                F.coalesce(F.col(k), F.lit(0.0)).alias("expected_purchases"),
            )
            for k, t in horizons.items()
        ]
    )
    return totals.select(F.inline(rows))


def frequency_fit_table_job(
    spark: SparkSession, folder: str, params: PurchaseParams = DEFAULT_PURCHASE_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return purchase_model.frequency_fit_table(_summary(spark, folder, as_of), params)


def expected_spend_job(
    spark: SparkSession, folder: str, params: SpendParams = DEFAULT_SPEND_PARAMS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    summary = _summary(spark, folder, as_of)
    spend = spend_model.expected_spend(F.col("frequency"), F.col("monetary"), params)
    return summary.select("customer_id", spend.alias("expected_average_profit"))


def lifetime_value_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    return with_lifetime_value(_summary(spark, folder, as_of), purchase, spend, months).select("customer_id", "clv")


def lifetime_value_horizons_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    summary = _summary(spark, folder, as_of)
    for months in (1, 3, 6, 12):
        summary = with_lifetime_value(summary, purchase, spend, months, name=f"clv_{months}")
    return summary.select("customer_id", "clv_1", "clv_3", "clv_6", "clv_12")


def score_with_fixed_parameters_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    return score_with_parameters(invoice_lines(spark, folder), purchase, spend, as_of, months)


def value_segments_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    scores = score_with_parameters(invoice_lines(spark, folder), purchase, spend, as_of, months, refuse_later=False)
    return scores.select("customer_id", "clv", "segment")


def approx_value_segments_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Segments from ``percentile_approx`` edges: one pass, no exact selection."""
    summary = checkpointed_summary(invoice_lines(spark, folder), as_of)
    valued = with_lifetime_value(summary, purchase, spend, months)
    edges = approx_segment_edges(valued)
    return valued.select("customer_id", "clv", segment_label(F.col("clv"), edges).alias("segment"))


def attach_scores_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Lifetime values, stored apart from the summary, joined to it one to one.

    Both tables are written in the same buckets of customer_id, so the join moves
    no rows, however often it is repeated.
    """
    summary_table, values_table = new_table_name("customer_summary"), new_table_name("lifetime_values")
    write_by_customer(_summary(spark, folder, as_of), summary_table)
    summary = spark.table(summary_table)
    write_by_customer(with_lifetime_value(summary, purchase, spend, months).select("customer_id", "clv"), values_table)
    return attach_scores(summary, spark.table(values_table))


def top_expected_purchases_job(
    spark: SparkSession, folder: str, params: PurchaseParams = DEFAULT_PURCHASE_PARAMS, k: int = 10, as_of=DEFAULT_AS_OF
) -> DataFrame:
    summary = _summary(spark, folder, as_of)
    parts = []
    for t in (1, 4):
        e = purchase_model.expected_purchases(F.col("frequency"), F.col("recency"), F.col("tenure"), float(t), params)
        scored = summary.select("customer_id", e.alias("expected_purchases"))
        top = ranked(scored, [F.col("expected_purchases").desc(), F.col("customer_id").asc()], k)
        parts.append(top.select(F.lit(t).alias("t_weeks"), "rank", "customer_id", "expected_purchases"))
    return parts[0].unionByName(parts[1])


def top_expected_spend_job(
    spark: SparkSession,
    folder: str,
    k: int = 10,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    scores = score_with_fixed_parameters_job(spark, folder, purchase, spend, months, as_of)
    top = ranked(scores, [F.col("expected_average_profit").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", "customer_id", "frequency", "monetary", "expected_average_profit")


def top_lifetime_value_job(
    spark: SparkSession,
    folder: str,
    k: int = 10,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    scores = score_with_fixed_parameters_job(spark, folder, purchase, spend, months, as_of)
    top = ranked(scores, [F.col("clv").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", *SCORE_COLUMNS)


def forecast_by_segment(scores: DataFrame) -> DataFrame:
    return (
        scores.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            *[F.sum(c).alias(c) for c in ("expected_purc_1_week", "expected_purc_1_month", "expected_purc_3_month", "clv")],
        )
    )


def forecast_by_segment_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    return forecast_by_segment(score_with_fixed_parameters_job(spark, folder, purchase, spend, months, as_of))


def forecast_by_channel_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Forecasts totalled by the sales channel of each customer's current account."""
    scores = score_with_fixed_parameters_job(spark, folder, purchase, spend, months, as_of)
    channels = current_channel(account_updates(spark, folder))
    joined = scores.join(channels, "customer_id", "left")
    return joined.groupBy("channel").agg(
        F.count("*").alias("customers"),
        *[F.sum(c).alias(c) for c in ("expected_purc_1_month", "expected_purc_3_month", "clv")],
    )


def segment_summary(scores: DataFrame) -> DataFrame:
    """Count, mean and sum of every scored measure per non-empty segment."""
    aggs = [F.count("*").alias("n")]
    for c in SCORED_MEASURES:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.sum(c).alias(f"{c}_sum")]
    return scores.where(F.col("segment").isNotNull()).groupBy("segment").agg(*aggs)


def segment_summary_job(
    spark: SparkSession,
    folder: str,
    purchase: PurchaseParams = DEFAULT_PURCHASE_PARAMS,
    spend: SpendParams = DEFAULT_SPEND_PARAMS,
    months: int = 3,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    return segment_summary(score_with_fixed_parameters_job(spark, folder, purchase, spend, months, as_of))


def score_customers_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    return score_customers(invoice_lines(spark, folder), as_of, months).scores


def segment_valuation_report_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    report = segment_summary(score_customers_job(spark, folder, as_of, months))
    return report.withColumn("frequency_sum", F.col("frequency_sum").cast("double"))


def export_customer_scores(
    spark: SparkSession, folder: str, output: str, as_of=DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Score customers, replace ``output`` with the CSV result and return the scores.

    The returned rows are read back from the written folder, so they are the
    exported rows exactly, and the fit runs once.
    """
    scores = score_customers(invoice_lines(spark, folder), as_of, months).scores
    write_scores_csv(scores, output)
    return read_scores_csv(spark, output)


def export_customer_scores_job(
    spark: SparkSession, folder: str, output: str | None = None, as_of=DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Export to ``output``, by default a new folder under the session's checkpoint folder."""
    return export_customer_scores(spark, folder, output or work_path(spark, "customer-scores"), as_of, months)


def write_scores_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fixed-parameter scores as CSV and read them back."""
    output = work_path(spark, "scores-csv")
    write_scores_csv(score_with_fixed_parameters_job(spark, folder), output)
    return read_scores_csv(spark, output)


REPORT_SCHEMA = "section string, item string, metric string, value double"


def _long(df: DataFrame, section: str, item_col, metrics: list[str]) -> DataFrame:
    """Reshape ``df`` to (section, item, metric, value) rows."""
    return df.select(
        F.lit(section).alias("section"),
        item_col.cast("string").alias("item"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("kv"),
    ).select("section", "item", "kv.metric", "kv.value")


def purchase_forecast_report(lines: DataFrame, as_of=DEFAULT_AS_OF, penalty: float = 0.001) -> DataFrame:
    """The interactive forecast session as one long table of (section, item, metric, value).

    Sections: ``profile`` (raw quantity and price), ``summary`` (the model
    input), ``fit`` (fitted purchase parameters), ``top_1_week`` and
    ``top_4_weeks`` (ten best buyers), ``total`` (company-wide expected
    purchases) and ``fit_check`` (actual against modelled customers per
    purchase count).
    """
    from customer_value.operators import profiling

    spark = lines.sparkSession
    fields = [f for f in profiling.PROFILE_FIELDS]
    raw = _long(profiling.profile(lines, ["quantity", "price"]), "profile", F.col("column"), fields)
    summary = checkpointed_summary(lines, as_of)
    described = _long(profiling.profile(summary, ["recency", "tenure", "frequency", "monetary"]), "summary", F.col("column"), fields)
    fit = purchase_model.fit_purchase_model(summary, penalty)
    p = fit.params
    fitted = spark.createDataFrame(
        [("fit", "purchase", k, float(v)) for k, v in zip(("r", "alpha", "a", "b"), p.as_tuple())]
        + [("fit", "purchase", "converged", 1.0 if fit.converged else 0.0)],
        REPORT_SCHEMA,
    )
    parts = [raw, described, fitted]
    for t, name in ((1.0, "top_1_week"), (4.0, "top_4_weeks")):
        e = purchase_model.expected_purchases(F.col("frequency"), F.col("recency"), F.col("tenure"), t, p)
        top = ranked(summary.select("customer_id", e.alias("expected_purchases")),
                     [F.col("expected_purchases").desc(), F.col("customer_id").asc()], 10)
        parts.append(_long(top, name, F.col("customer_id"), ["rank", "expected_purchases"]))
    horizons = {f"weeks_{int(t)}": t for t in PURCHASE_HORIZONS.values()}
    totals = purchase_model.with_expected_purchases(summary, horizons, p).agg(
        *[F.sum(k).alias(k) for k in horizons]
    )
    parts.append(_long(totals, "total", F.lit("expected_purchases"), list(horizons)))
    check = purchase_model.frequency_fit_table(summary, p)
    parts.append(_long(check, "fit_check", F.col("n"), ["actual", "modelled"]))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def purchase_forecast_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_forecast_report(invoice_lines(spark, folder))
