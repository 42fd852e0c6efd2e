"""Document quality from a linear-chain conditional random field over lines.

Each line gets features of its own and of its neighbours: character classes,
word repetition, word lengths, copies of earlier lines. The field labels lines
good or bad, with weights for the change between them. Forward-backward gives
each line's probability of being good, and the average by line length is the
document's, corrected by a logistic curve. Training takes every line of a
labelled document to have the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.byte_bpe import text_slices
from customer_value.llm.label_samples import held_out, labelled_texts
from customer_value.llm.tables import DOCUMENTS, LABELS, memory_returned, read_table
from customer_value.llm.toxicity import fit_logistic

THRESHOLD = 0.3
#: Labelled documents to learn from; each gives all its lines.
SAMPLE_DOCUMENTS = 3000
ROUNDS = 150
PENALTY = 2.0
LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL, BREAK = range(7)
OWN_FEATURES = 10
GROUP_CHARACTERS = 1_000_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each code point."""
    classes = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for c in range(0x110000):
        letter = chr(c)
        if letter.isalpha():
            classes[c] = UPPER if letter.isupper() else LOWER
        elif letter.isdigit():
            classes[c] = DIGIT
        elif letter.isspace():
            classes[c] = SPACE
    classes[[ord(c) for c in ".,;:'\"-?()“”„«»‘’¿¡…–"]] = MARK
    classes[ord("\n")] = BREAK
    return classes


def word_features(line: str, earlier: set[str]) -> tuple[float, float, float, float, float]:
    """Words, share repeated from the word before, share of distinct words, mean length, whether the line came before."""
    words = line.split()
    if not words:
        return 0.0, 0.0, 1.0, 0.0, 0.0
    n = len(words)
    again = line in earlier
    earlier.add(line)
    return n, sum(map(eq, words, words[1:])) / n, len(set(words)) / n, (len(line) - n + 1) / n, again


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in characters, and the number of lines of each text.

    Texts are taken a few at a time, about ``GROUP_CHARACTERS`` together, to bound the memory for single characters.
    """
    group = np.cumsum([len(t) for t in texts]) // GROUP_CHARACTERS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    parts = [group_features(texts[a:b]) for a, b in zip(cuts, cuts[1:])]
    return tuple(np.concatenate(x) for x in zip(*parts))


def group_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of :func:`line_features` for one group of texts."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    classes = character_classes()[points]
    line = np.cumsum(classes == BREAK) - (classes == BREAK)
    counts = np.bincount(line * 7 + classes, minlength=7 * (int(line[-1]) + 1)).reshape(-1, 7).astype(float)
    n_lines = np.array([t.count("\n") + 1 for t in texts])
    length = counts[:, :BREAK].sum(axis=1)
    some = np.maximum(length, 1)
    words = []
    for text in texts:
        earlier: set[str] = set()
        words += [word_features(x, earlier) for x in text.split("\n")]
    n, repeated, distinct, mean, again = np.array(words, dtype=float).T
    own = np.stack(
        [
            counts[:, UPPER] / np.maximum(counts[:, UPPER] + counts[:, LOWER], 1),
            counts[:, DIGIT] / some,
            5 * np.minimum(counts[:, SYMBOL] / some, 0.2),
            5 * np.minimum(counts[:, MARK] / some, 0.2),
            repeated,
            1 - distinct,
            np.log1p(n) / 5,
            np.minimum(mean, 20) / 10,
            again,
            n == 0,
        ],
        axis=1,
    )
    doc = np.repeat(np.arange(len(texts)), n_lines)
    same = (doc[1:] == doc[:-1])[:, None]
    edge = np.zeros((1, own.shape[1]))
    before, after = np.concatenate([edge, own[:-1] * same]), np.concatenate([own[1:] * same, edge])
    return np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1), length, n_lines


def good_marginals(scores: np.ndarray, n_lines: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each change (from, to).

    ``scores`` favour good lines, in order; documents are handled side by side, line by line.
    """
    first = np.cumsum(n_lines) - n_lines
    order = np.argsort(-n_lines, kind="stable")
    going = np.searchsorted(-n_lines[order], -np.arange(1, n_lines.max(initial=0) + 1), side="right")
    unary = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    weight = np.exp(change)
    forward, backward = np.empty_like(unary), np.empty_like(unary)
    for t, n in enumerate(going):
        at = first[order[:n]] + t
        now = unary[at] * (forward[at - 1] @ weight if t else 1.0)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    changes = np.zeros((2, 2))
    for t in range(len(going) - 1, -1, -1):
        at = first[order[: going[t]]] + t
        backward[at] = 1.0
        if t + 1 < len(going):
            on = at[: going[t + 1]]
            later = unary[on + 1] * backward[on + 1]
            pair = forward[on][:, :, None] * weight * later[:, None, :]
            changes += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            message = later @ weight.T
            backward[on] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), changes


@dataclass
class QualityModel:
    weights: np.ndarray
    change: np.ndarray
    curve: np.ndarray

    def goodness(self, texts: list[str]) -> np.ndarray:
        """The average probability of good lines in each text, by length; a text without characters counts as one line."""
        features, length, n_lines = line_features(texts)
        good, _ = good_marginals(features @ self.weights, n_lines, self.change)
        first = np.cumsum(n_lines) - n_lines
        share = length + 1e-9
        return np.add.reduceat(good * share, first) / np.add.reduceat(share, first)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(curve_features(self.goodness(texts)) @ self.curve, -30, 30)))


def curve_features(goodness: np.ndarray) -> np.ndarray:
    inside = np.clip(goodness, 1e-4, 1 - 1e-4)
    return np.stack([np.ones(len(inside)), np.log(inside / (1 - inside))], axis=1)


def train(texts: list[str], quality: list[int], rounds: int = ROUNDS) -> QualityModel:
    """Fit the field by adaptive gradient steps on the penalised likelihood, then the curve of the document scores."""
    if not texts:
        return QualityModel(np.zeros(3 * OWN_FEATURES + 1), np.zeros((2, 2)), np.array([0.0, 1.0]))
    features, _, n_lines = line_features(texts)
    label = np.repeat(np.array(quality), n_lines)
    seen = np.zeros((2, 2))
    for k in (0, 1):
        seen[k, k] = (n_lines[np.array(quality) == k] - 1).sum()
    size = features.shape[1]
    weights, pace = np.zeros(size + 4), np.zeros(size + 4)
    for turn in range(rounds):
        good, changes = good_marginals(features @ weights[:size], n_lines, weights[size:].reshape(2, 2))
        slope = np.concatenate([features.T @ (label - good), (seen - changes).ravel()]) - PENALTY * weights
        pace = 0.9 * pace + 0.1 * slope**2
        weights += 0.1 * (1 - turn / rounds) * slope / (np.sqrt(pace) + 1e-8)
    model = QualityModel(weights[:size], weights[size:].reshape(2, 2), np.array([0.0, 1.0]))
    model.curve = fit_logistic(curve_features(model.goodness(texts)), np.array(quality, dtype=float))
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of each document, from its whole text alone; a null text scores as an empty one."""

    @memory_returned
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches, ("doc_id", "text"), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(model.scores([t or "" for t in texts]), pa.float64())],
                names=["doc_id", "score"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose text scores at least ``threshold``, with all their columns; null texts are judged as empty."""

    @F.pandas_udf("double")
    @memory_returned
    def quality(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            whole = texts.fillna("").tolist()
            yield pd.Series(np.concatenate([model.scores(whole[k : k + 1000]) for k in range(0, len(whole), 1000)] or [np.empty(0)]))

    return documents.where(quality(documents["text"]) >= threshold)


def trained_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """The model fitted on a bounded sample of labelled documents outside the held-out fold."""
    return train(*labelled_texts(documents, labels, "quality", SAMPLE_DOCUMENTS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the documents table by a model trained on its labels outside the held-out fold."""
    documents = read_table(spark, folder, DOCUMENTS)
    model = trained_model(documents, read_table(spark, folder, LABELS))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
