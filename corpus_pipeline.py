"""Turns the documents table into packed training sequences.

Stages, each on what the one before it kept: drop documents of low quality,
keep one document of each near-duplicate group, drop documents that show
benchmark passages, replace secrets, and pack the rest into windows. Each
stage's result is written as Parquet and read back, so a lost executor costs
at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from customer_value.llm.decontamination import without_benchmark
from customer_value.llm.line_quality import good_documents, trained_model
from customer_value.llm.near_duplicates import without_near_duplicates
from customer_value.llm.packing import pack_pieces, token_pieces
from customer_value.llm.secrets_scan import redact_secrets
from customer_value.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_table
from customer_value.session import work_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model scores as good; it learns from the labels of the documents at hand."""
    return good_documents(docs, trained_model(docs, read_table(spark, sf_dir, LABELS)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that show no passage of a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, BENCHMARK))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids and their places in the training sequences."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one wrote."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        path = work_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
