"""Language identification: averaged embeddings of hashed character n-grams and a linear softmax.

Every n-gram within a word (its edges included) has a small vector; a text is
the average of its vectors, and a linear layer with a softmax turns it into
language probabilities. Both are trained by stochastic gradient descent on a
bounded sample of labelled documents. As all steps after the look-up are
linear, prediction uses one table of n-gram scores and reads every character
of every text. A temperature fitted on documents left out of training
calibrates the probabilities, and a threshold from the same documents marks
predictions that are better rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.byte_bpe import text_slices
from customer_value.llm.tables import DOCUMENTS, in_fold, read_table

FOLDS, HELD_OUT = 4, 2
#: Training sample: about this many documents, none longer than the second number of characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 20_000
SIZES = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSION = 12
EPOCHS = 3
LEARNING_RATE = 0.5
REJECT_ACCURACY = 0.99
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all n-grams of a text's words, in lower case; empty without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = letter_table()[points]
    if not letters.any():
        return np.empty(0, dtype=np.int64)
    points = np.where(letters, points, 0)
    points = np.concatenate([[0], points[letters | np.roll(letters, 1)], [0]]).astype(np.uint32)
    found, edge = [], points == 0
    for size in SIZES:
        count = len(points) - size + 1
        if count <= 0:
            continue
        value = np.full(count, size, dtype=np.uint32)
        inner = np.zeros(count, dtype=bool)
        for k in range(size):
            value = (value ^ points[k : k + count]) * np.uint32(0x01000193)
            if 0 < k < size - 1:
                inner |= edge[k : k + count]
        if size == 2:
            inner = edge[:count] & edge[1:]
        found.append(((value ^ (value >> np.uint32(15))) & np.uint32(BUCKETS - 1))[~inner])
    return np.concatenate(found).astype(np.int64)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # score of each bucket for each language
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, text: str) -> np.ndarray | None:
        """Calibrated probability of each language; None for a text without letters."""
        buckets = ngram_buckets(text)
        if not len(buckets):
            return None
        return softmax((self.table[buckets].mean(axis=0, dtype=np.float64) + self.bias) / self.temperature)


def train(texts: list[str], languages: list[str], seed: int = 3) -> LanguageModel:
    """Fit the model; every fifth text is left out for the temperature and the threshold.

    Texts without letters teach nothing. There must be at least one language.
    """
    names = tuple(sorted(set(languages)))
    label = np.array([names.index(x) for x in languages])
    samples = [ngram_buckets(t) for t in texts]
    order = np.random.default_rng(seed)
    known = order.permutation([i for i, s in enumerate(samples) if len(s)])
    kept, fitted = known[::5], np.setdiff1d(known, known[::5]) if len(known) > 20 else known
    vectors = order.uniform(-1, 1, (BUCKETS, DIMENSION)) / DIMENSION
    weights, bias = np.zeros((DIMENSION, len(names))), np.zeros(len(names))
    steps, done = EPOCHS * max(1, len(fitted)), 0
    for _ in range(EPOCHS):
        for i in order.permutation(fitted):
            buckets, times = np.unique(samples[i], return_counts=True)
            share = (times / times.sum())[:, None]
            mean = (vectors[buckets] * share).sum(axis=0)
            error = softmax(mean @ weights + bias)
            error[label[i]] -= 1
            rate = LEARNING_RATE * (1 - done / steps)
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            vectors[buckets] -= rate * np.minimum(share * 50, 1) * back
            done += 1
    table = vectors @ weights
    scores = np.array([table[samples[i]].mean(axis=0) + bias for i in kept]).reshape(len(kept), len(names))
    temperature, threshold = calibrated(scores, label[kept])
    return LanguageModel(names, table.astype(np.float32), bias, temperature, threshold)


def calibrated(scores: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """The temperature of the least log loss, and the lowest threshold that keeps accuracy at REJECT_ACCURACY."""
    if not len(label):
        return 1.0, 0.5
    choices = np.geomspace(0.05, 5, 60)
    doubt = 1 / (len(label) + 2)  # no finite sample proves a language certain
    target = np.full(scores.shape, doubt / scores.shape[1])
    target[np.arange(len(label)), label] += 1 - doubt
    loss = [-(target * np.log(softmax(scores / t) + 1e-300)).sum() for t in choices]
    temperature = float(choices[int(np.argmin(loss))])
    chance = softmax(scores / temperature)
    best, right = chance.max(axis=1), chance.argmax(axis=1) == label
    order = np.argsort(-best)
    accuracy = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(accuracy >= REJECT_ACCURACY)
    return temperature, float(best[order[good[-1]]]) if len(good) else 1.0


def training_sample(documents: DataFrame, wanted: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """About ``wanted`` rows ``(text, lang)``, picked by a hash of the id."""
    labelled = documents.where("lang is not null and text is not null").where(F.length("text") <= SAMPLE_CHARACTERS)
    share = wanted / max(1, documents.select("doc_id").count())
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("text", "lang")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of each document, from its text alone.

    ``score`` is the calibrated probability and ``rejected`` marks scores under
    the model's threshold. A null text, or one without letters, gives ``und``
    with score 0, rejected.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches, ("doc_id", "text")):
            chances = [model.probabilities(t) if t else None for t in texts]
            score = [0.0 if p is None else float(p.max()) for p in chances]
            names = [UNDETERMINED if p is None else model.languages[int(p.argmax())] for p in chances]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array([s < model.threshold or not s for s in score], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table by a model trained on its labelled rows outside the held-out fold."""
    documents = read_table(spark, folder, DOCUMENTS)
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    sample = training_sample(documents.where(~held_out)).toArrow().to_pydict()
    if not sample["lang"]:
        sample = {"text": ["a"], "lang": [UNDETERMINED]}  # nothing to learn from
    found = identify_languages(documents, train(sample["text"], sample["lang"]))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
