"""Toxicity scores from a lexicon that also catches misspelled terms, weighed by their context.

The lexicon is learned from labelled documents: words far more frequent in
toxic ones. It is kept as tries. For each distinct word of a text, a
Levenshtein automaton (which accepts all strings within one edit) runs along
them, so a word is compared with all terms in reach at once. Words around a match
tell abuse from quotation: quotation marks and verbs of reporting near a term
take it out of the direct matches, an address to the reader near it adds to
them. A logistic model turns these sums into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.byte_bpe import text_slices
from customer_value.llm.label_samples import held_out, labelled_texts
from customer_value.llm.tables import DOCUMENTS, LABELS, read_table

#: A term must appear between this many different pairs of words in toxic texts.
LEAST_CONTEXTS = 4
LEAST_WEIGHT = 2.0
#: Shorter terms must be spelled right.
LEAST_FUZZY_LENGTH = 5
CONTEXT_WORDS = 6
MAX_WORDS = 1_000_000
EDGES = ".,;:!?\"'“”„«»‘’()[]{}<>*#$%&|_-…"
QUOTES = frozenset("\"“”„«»")
#: Verbs of reporting and words for quoting in the four languages of the corpus.
REPORTING = frozenset(
    "said says wrote writes quote quoted quotes called reported term word "
    "sagte schrieb zitat nannte wort dijo escribió cita llamó palabra dit écrit citation appelé mot".split()
)
#: Words that address the reader.
ADDRESS = frozenset("you your you're yourself du dich dir dein deine ihr euch tú tu te usted ustedes vosotros toi vous ton votre".split())


class LevenshteinAutomaton:
    """Accepts the strings within ``edits`` insertions, deletions or replacements of a word.

    A state lists the positions of the word that can be reached, each with the
    edits spent so far.
    """

    def __init__(self, word: str, edits: int = 1) -> None:
        self.word, self.edits = word, edits

    def start(self) -> dict[int, int]:
        return {i: i for i in range(min(self.edits, len(self.word)) + 1)}

    def step(self, state: dict[int, int], letter: str) -> dict[int, int]:
        reached: dict[int, int] = {}
        for i, spent in state.items():
            moves = [(i, spent + 1)]  # an inserted letter
            if i < len(self.word):
                moves.append((i + 1, spent + (self.word[i] != letter)))
            for at, cost in moves:
                while cost <= self.edits and cost < reached.get(at, self.edits + 1):
                    reached[at] = cost
                    if at == len(self.word):
                        break
                    at, cost = at + 1, cost + 1  # left-out letters of the word
        return reached

    def accepted(self, state: dict[int, int]) -> int | None:
        """Edits of the string read so far, or None if it isn't accepted."""
        return state.get(len(self.word))


def add_to_trie(trie: dict, letters: str, weight: float) -> None:
    """Store the weight under ``None`` at the end of the letters' path."""
    for letter in letters:
        trie = trie.setdefault(letter, {})
    trie[None] = max(weight, trie.get(None, weight))


def within_one_edit(trie: dict, word: str) -> float | None:
    """The largest weight among the trie's strings that the word's automaton accepts."""
    automaton = LevenshteinAutomaton(word)
    best, stack = None, [(trie, automaton.start())]
    while stack:
        node, state = stack.pop()
        for letter, below in node.items():
            if letter is None:
                if automaton.accepted(state) is not None:
                    best = max(best or 0.0, below)
            elif after := automaton.step(state, letter):
                stack.append((below, after))
    return best


class Lexicon:
    """Terms with weights, kept as tries that an automaton can be run along.

    One edit leaves the first or the second half of a term as it is. So terms
    are filed under either half, with the rest in a trie (read backwards for
    the second half), and the automaton only meets terms that share a half
    with the word.
    """

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.heads: dict[str, dict] = {}
        self.tails: dict[str, dict] = {}
        for term, weight in terms.items():
            if len(term) >= LEAST_FUZZY_LENGTH:
                half = len(term) // 2
                add_to_trie(self.heads.setdefault(term[:half], {}), term[half:], weight)
                add_to_trie(self.tails.setdefault(term[half:], {}), term[:half][::-1], weight)
        self.head_lengths = sorted({len(h) for h in self.heads})
        self.tail_lengths = sorted({len(t) for t in self.tails})

    def match(self, word: str) -> tuple[float, bool] | None:
        """Weight of the best term in reach, and whether the word is spelled like it; None without one."""
        exact = self.terms.get(word)
        if exact is not None:
            return exact, True
        found = [within_one_edit(self.heads[word[:n]], word[n:]) for n in self.head_lengths if word[:n] in self.heads]
        found += [within_one_edit(self.tails[word[-n:]], word[:-n][::-1]) for n in self.tail_lengths if word[-n:] in self.tails]
        best = max((w for w in found if w is not None), default=None)
        return None if best is None else (best, False)


class WordMatches(dict):
    """Lexicon matches by word as it stands in a text, worked out when a word is first met."""

    def __init__(self, lexicon: Lexicon) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[float, bool] | None:
        found = self[word] = self.lexicon.match(word.strip(EDGES).lower())
        return found


def context_of(words: list[str], at: int) -> tuple[bool, bool]:
    """Whether the words around a match quote it, and whether they address the reader."""
    near = words[max(0, at - CONTEXT_WORDS) : at + CONTEXT_WORDS + 1]
    plain = {w.strip(EDGES).lower() for w in near}
    before = sum(w.count(q) for w in words[max(0, at - CONTEXT_WORDS) : at] for q in QUOTES) + sum(words[at][:2].count(q) for q in QUOTES)
    after = sum(w.count(q) for w in words[at + 1 : at + CONTEXT_WORDS + 1] for q in QUOTES) + sum(words[at][-2:].count(q) for q in QUOTES)
    return bool((before and after) or plain & REPORTING), bool(plain & ADDRESS)


def text_features(text: str, matches: WordMatches) -> list[float]:
    """Direct, quoted and misspelled match weights of a whole text, addressed ones again, and their density."""
    if len(matches) > MAX_WORDS:
        matches.clear()
    words = text.split()
    found = list(map(matches.__getitem__, words))
    direct = quoted = misspelled = addressed = strongest = 0.0
    if any(found):
        for at, hit in enumerate(found):
            if hit is None:
                continue
            weight, exact = hit
            is_quoted, is_addressed = context_of(words, at)
            if is_quoted:
                quoted += weight
            elif exact:
                direct += weight
                strongest = max(strongest, weight)
            else:
                misspelled += weight
            addressed += weight * (is_addressed and not is_quoted)
    size = math.log(len(words) + 10)
    total = direct + misspelled
    return [1.0, math.log1p(direct), math.log1p(quoted), math.log1p(misspelled), math.log1p(addressed), strongest, math.log1p(100 * total / (len(words) + 20)), size / 10]


def learn_lexicon(texts: list[str], toxic: list[int]) -> Lexicon:
    """Words far more frequent in toxic texts than in clean ones, weighed by the log of the ratio.

    What counts is in how many different contexts (the words before and after)
    a word appears, so a text with many copies counts like a single one.
    """
    numbers: dict[str, int] = {"": 0}
    words, labels = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for text, label in zip(texts, toxic):
        found = [numbers.setdefault(w.strip(EDGES).lower(), len(numbers)) for w in text.split()]
        words.append(np.array([*found, 0], dtype=np.int64))
        labels.append(np.full(len(found) + 1, label))
    word, label = np.concatenate(words), np.concatenate(labels)
    context = (word * 1_000_003 + np.roll(word, 1)) * 1_000_003 + np.roll(word, -1)
    _, first = np.unique(context * 2 + label, return_index=True)
    count = np.bincount(word[first] * 2 + label[first], minlength=2 * len(numbers)).reshape(-1, 2)
    count[0] = 0
    good, bad = count.T
    weight = np.log((bad + 0.5) / (bad.sum() + 1)) - np.log((good + 0.5) / (good.sum() + 1))
    chosen = np.flatnonzero((bad >= LEAST_CONTEXTS) & (weight >= LEAST_WEIGHT))
    chosen = set(chosen.tolist())
    return Lexicon({w: float(weight[k]) for w, k in numbers.items() if k in chosen and len(w) > 1})


def fit_logistic(features: np.ndarray, label: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton's method; the first feature is the constant."""
    weights = np.zeros(features.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[0] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (label - p) - ridge * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: str, matches: WordMatches) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(text_features(text, matches), self.weights), -30, 30))))


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the lexicon on all texts, and the logistic weights with lexicons that haven't seen the text at hand."""
    rows, labels = [], []
    for half in (0, 1):
        lexicon = learn_lexicon(texts[half::2], toxic[half::2])
        matches = WordMatches(lexicon)
        rows += [text_features(t, matches) for t in texts[1 - half :: 2]]
        labels += toxic[1 - half :: 2]
    features = np.array(rows, dtype=float).reshape(len(rows), 8)
    return ToxicityModel(learn_lexicon(texts, toxic), fit_logistic(features, np.array(labels, dtype=float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of each document, from its whole text alone; a null text scores as an empty one."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = WordMatches(model.lexicon)
        for doc_ids, texts in text_slices(batches, ("doc_id", "text")):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([model.score(t or "", matches) for t in texts], pa.float64())],
                names=["doc_id", "score"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table by a model trained on its labels outside the held-out fold."""
    documents = read_table(spark, folder, DOCUMENTS)
    model = train(*labelled_texts(documents, read_table(spark, folder, LABELS), "toxic"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
