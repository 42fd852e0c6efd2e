"""The corpus pipeline from end to end: on the small tables with odd rows, and on empty ones."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from customer_value.llm.packing import END_ID, WINDOW


def test_every_kept_document_arrives_in_the_sequences(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kept = []

    def noted(stage):
        def run(spark, docs, sf_dir):
            kept.append({r.doc_id for r in docs.select("doc_id").collect()})
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, noted(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    sizes = [len(ids) for ids in kept]
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > sizes[0] / 2
    assert set(pieces.doc_id) == kept[-1]
    assert (pieces.length * 4 == pieces.ids.map(len)).all()
    assert pieces.groupby("doc_id").length.sum().eq(pieces.groupby("doc_id").doc_tokens.first()).all()
    last = pieces.sort_values("start").groupby("doc_id").ids.last()
    assert all(np.frombuffer(ids, "<u4")[-1] == END_ID for ids in last)
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= WINDOW and filled.sum() > 0.95 * WINDOW * len(filled)


@pytest.mark.parametrize("empty", [("documents",), ("documents", "labels", "benchmark")])
def test_empty_tables_give_no_sequences(spark, tmp_path, empty):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", f"{name}.parquet"))
        table.where(F.lit(name not in empty)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
