"""Bounded samples of labelled documents for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.llm.tables import in_fold

#: About this many documents, none longer than the second number of characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 8000, 20_000
FOLDS, HELD_OUT = 5, 0


def held_out() -> Column:
    """Whether a document's labels are kept from training."""
    return in_fold(F.col("doc_id"), FOLDS, HELD_OUT)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, wanted: int = SAMPLE_DOCUMENTS
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of about ``wanted`` documents outside the held-out fold, picked by a hash of the id.

    Null labels and null texts are left out. The sampled ids are few by
    construction, so they are sent to the tasks that read the texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    share = int(1_000_000 * wanted / max(1, known.count())) + 1
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("doc_id", F.col(label).alias("label"))
    texts = documents.where("text is not null").where(F.length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text")
    rows = texts.join(F.broadcast(picked), "doc_id").select("text", "label").toArrow().to_pydict()
    return rows["text"], [int(x) for x in rows["label"]]
