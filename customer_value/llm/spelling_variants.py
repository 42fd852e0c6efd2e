"""Groups spelling variants: words one letter apart from a far more frequent word.

1. Words are counted in tasks and added up.
2. Two words that differ by one inserted, deleted or replaced letter agree in
   their first or in their last half. Each word is filed under both halves, once
   for words of its own length and once for words a letter shorter. Halves share
   buckets by hash, so that a bucket holds some thousand words.
3. In a bucket, an index keeps for each position and letter the words that have
   it there, one bit for a word. Reading a word letter by letter updates two such
   sets with a few operations on whole machine words: those without a difference
   so far, and those with one. For an inserted letter, the second set looks one
   position further.
4. The most frequent near word, if it is clearly more frequent, is the word's
   form. Following forms to the end takes few joins: counts at least double at
   each step, and every join doubles the steps taken.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.llm.tables import cut_between
from customer_value.session import reliable_checkpoint

LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
NO_LETTER = re.compile(f"[^{LETTERS}]")
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 2
#: Distinct words whose counts a task holds before it passes them on.
COUNTED_WORDS = 1 << 18
#: Entries of a bucket, about, and of the index that a task builds at a time.
BUCKET_WORDS = 1 << 12
INDEX_WORDS = 1 << 14
#: Words that are looked up together.
ASKED_WORDS = 1 << 10


def lower_ascii(text: str) -> str:
    """The text with only A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().decode()


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough, from whole texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= least_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for part in cut_between(text.as_py() or "", NO_LETTER):
                    counts.update(WORD.findall(lower_ascii(part)))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    parts = documents.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """For each position and letter, a bit set of the words that have the letter there; all words are equally long."""

    def __init__(self, letters: np.ndarray) -> None:
        self.words = len(letters)
        self.size = -(-self.words // 64)
        self.sets, self.rows = [], []
        for place in letters.T:
            there, number = np.unique(place, return_inverse=True)
            bits = np.zeros((len(there) + 1, 64 * self.size), dtype=bool)  # the last row is the empty set
            bits[number, np.arange(self.words)] = True
            row = np.full(256, len(there))
            row[there] = np.arange(len(there))
            self.sets.append(np.packbits(bits, axis=1, bitorder="little").view(np.uint64))
            self.rows.append(row)

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each given letter, the set of words with it at a place."""
        return self.sets[place][self.rows[place][letters]]

    def all_words(self, times: int) -> np.ndarray:
        return np.repeat(np.packbits(np.arange(64 * self.size) < self.words, bitorder="little").view(np.uint64)[None], times, axis=0)

    def with_one_replaced(self, asked: np.ndarray) -> np.ndarray:
        """For each asked word, the set of words that differ in exactly one letter."""
        exact = self.all_words(len(asked))
        one = np.zeros_like(exact)
        for place in range(asked.shape[1]):
            same = self.having(place, asked[:, place])
            one &= same
            one |= exact & ~same
            exact &= same
        return one

    def with_one_inserted(self, asked: np.ndarray) -> np.ndarray:
        """For each asked word, the set of words, a letter longer, that have one letter more somewhere."""
        exact = self.all_words(len(asked))
        one = exact.copy()
        for place in range(asked.shape[1]):
            exact &= self.having(place, asked[:, place])
            one &= self.having(place + 1, asked[:, place])
            one |= exact
        return one


def members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bit number of every bit that is set."""
    row, at = np.nonzero(sets)
    bits = np.unpackbits(sets[row, at][:, None].view(np.uint8), axis=1, bitorder="little")
    which, bit = np.nonzero(bits)
    return row[which], 64 * at[which] + bit


def near_in_bucket(side: int, length: int, words: list[bytes], counts: np.ndarray, is_asked: np.ndarray, is_held: np.ndarray) -> Iterator[tuple]:
    """Pairs (word, near word, its count) of one bucket, each in both directions.

    Words of ``length`` letters are asked for; words of that length or one
    letter more are held. Side 0 returns pairs that agree in their first half,
    side 1 the others, so no pair comes twice.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    half = length // 2

    def letters(numbers: np.ndarray, size: int) -> np.ndarray:
        return np.frombuffer(b"".join(words[i] for i in numbers), dtype=np.uint8).reshape(-1, size)

    asked = np.flatnonzero(is_asked & (sizes == length))
    for size in (length, length + 1):
        held = np.flatnonzero(is_held & (sizes == size))
        if not len(asked) or not len(held):
            continue
        held_letters = letters(held, size)
        index = PositionIndex(held_letters)
        for at in range(0, len(asked), ASKED_WORDS):
            some = asked[at : at + ASKED_WORDS]
            some_letters = letters(some, length)
            row, column = members(index.with_one_replaced(some_letters) if size == length else index.with_one_inserted(some_letters))
            agree = (some_letters[row, :half] == held_letters[column, :half]).all(axis=1)
            right = agree if side == 0 else ~agree
            one, other = some[row[right]].tolist(), held[column[right]].tolist()
            yield from ((words[a], words[b], counts[b]) for a, b in zip(one, other))
            if size > length:
                yield from ((words[b], words[a], counts[a]) for a, b in zip(one, other))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words ``(word, n)`` that are one letter apart, in both directions."""
    entries = 4 * vocabulary.count()
    buckets = max(1, entries // BUCKET_WORDS)
    filed = []
    for shorter in (0, 1):
        length = F.length("word") - shorter
        half = (length / 2).cast("int")
        for side, part in enumerate((F.substr("word", F.lit(1), half), F.expr("right(word, cast((length(word) - %d) / 2 as int))" % shorter))):
            filed.append(F.struct(F.lit(side).alias("side"), length.alias("length"), part.alias("half")))
    entry = vocabulary.select("word", "n", F.explode(F.array(*filed)).alias("file")).select(
        "word", "n", "file.side", "file.length", F.pmod(F.xxhash64("file.side", "file.length", "file.half"), F.lit(buckets)).alias("bucket")
    )
    key = ["bucket", "length", "side"]
    sizes = entry.groupBy(*key).agg(F.count("*").alias("held")).where("held > 1")
    blocks = F.ceil(F.col("held") / INDEX_WORDS).cast("int")
    placed = entry.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("word"), blocks).cast("int"))
    asked = F.length("word") == F.col("length")
    # An asked word meets every block of held words; a longer one is only held, in its own block.
    to = F.when(asked, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("own"))
    rows = placed.select(*key, "n", "own", asked.alias("asked"), F.encode("word", "ISO-8859-1").alias("word"), F.explode(to).alias("block"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kept = None, []
        for batch in batches:
            names = np.stack([batch.column(c).to_numpy() for c in (*key, "block")])
            starts = np.flatnonzero(np.concatenate([[True], (names[:, 1:] != names[:, :-1]).any(axis=0)])).tolist()
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                name = tuple(names[:, a].tolist())
                if name != now:
                    yield from pairs(now, kept)
                    now, kept = name, []
                kept.append(batch.slice(a, b - a))
        yield from pairs(now, kept)

    def pairs(name: tuple | None, kept: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not kept:
            return
        table = pa.Table.from_batches(kept)
        _, length, side, block = name
        is_asked = table.column("asked").to_numpy()
        is_held = table.column("own").to_numpy() == block
        rows = near_in_bucket(side, length, table.column("word").to_pylist(), table.column("n").to_numpy(), is_asked, is_held)
        if rows := list(rows):
            one, other, n = zip(*rows)
            arrays = [pa.array([w.decode("latin-1") for w in column]) for column in (one, other)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(n, pa.int64())], names=["word", "near", "near_n"])

    grouped = rows.repartition(*key, "block").sortWithinPartitions(*key, "block")
    return grouped.mapInArrow(found, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row for each frequent word of the texts.

    Words are runs of Latin letters, of which only A-Z are lower-cased.
    ``n_near`` counts the words one letter apart. ``form`` is the most frequent
    of them (the first in code-point order, if several are), if it is at least
    ``ratio`` times as frequent, else null; ``root`` is where forms lead in the
    end, the word itself if it has none. Null and empty texts have no words;
    repeated rows count each time; an empty table gives an empty result.
    """
    vocabulary = reliable_checkpoint(word_counts(documents, least_letters, least_count))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best")
    )
    joined = vocabulary.join(best, "word", "left")
    form_n = -F.col("best.least")
    frequent = form_n >= ratio * F.col("n")
    words = joined.select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, form_n).alias("form_n")
    )
    words = reliable_checkpoint(words.withColumn("root", F.coalesce("form", "word")))
    highest = words.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(ratio, highest / least_count), ratio)  # no chain of forms is longer
    for _ in range(math.ceil(math.log2(max(1.0, steps)))):
        onward = words.select(F.col("word").alias("root"), F.col("root").alias("next"))
        words = reliable_checkpoint(words.join(onward, "root").drop("root").withColumnRenamed("next", "root"))
    return words.select("word", "form", "root", "n", "n_near", "form_n")
