"""Finds benchmark passages in training documents by spaced seeds, tolerant of replaced words.

A spaced seed is a mask over a few consecutive words: it hashes some of them
and ignores the rest, so a passage with a replaced word still meets its
original at the masks that skip that word. Documents and benchmark items are
joined on these hashes; around each hit, the two texts are laid side by side
and the overlap counts when enough words of a stretch agree.

Before the join, tasks look their hashes up in a bit map of the benchmark's
hashes. Its size is fixed, whatever the size of the benchmark, and it only
spares the join rows that can't match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.tables import BENCHMARK, DOCUMENTS, memory_returned, read_table
from customer_value.session import reliable_checkpoint, work_path

#: 1 hashes a word and 0 ignores it. Wherever two of 13 words are replaced, one of these misses both.
MASKS = ("11101011", "1101100111", "110011111")
#: The same for shorter items, by their least number of words: two replaced words in 10, and one in 8.
SHORT_MASKS = {10: ("110111", "111000101", "1011101"), 8: ("110111", "1110101")}
#: Shorter items are hashed whole.
LEAST_MASKED_WORDS = min(SHORT_MASKS)
STRETCH_WORDS = 13
EQUAL_SHARE = 0.8
BITMAP_BITS = 1 << 24
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER = bytes(range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, without ASCII punctuation and with A-Z in lower case."""
    words = text.translate(_LOWER, PUNCTUATION).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def item_masks(n_words: int, masks: tuple[str, ...] = MASKS) -> tuple[str, ...]:
    """The masks for an item of so many words; under 8 words it is hashed whole."""
    if n_words >= STRETCH_WORDS:
        return masks
    return next((short for least, short in SHORT_MASKS.items() if n_words >= least), ("1" * n_words,) if n_words else ())


def seed_hashes(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every mask at every position, and those positions."""
    keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for mask in masks:
        count = len(words) - len(mask) + 1
        if count <= 0:
            continue
        key = np.full(count, int("1" + mask, 2), dtype=np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                key *= _MIX
                key += words[k : k + count]
        keys.append(key ^ (key >> np.uint64(29)))
        places.append(np.arange(count))
    return np.concatenate(keys).view(np.int64), np.concatenate(places)


def seeded(texts: DataFrame, masks: Callable[[int], tuple[str, ...]], bitmap: np.ndarray | None = None) -> DataFrame:
    """``id, words, keys, places`` of rows ``(id, text)``, only with keys in the bit map if one is given.

    ``masks`` gives the masks for a number of words. ``words`` holds 32 bits of each word's hash. Rows left without keys are not returned.
    """

    @memory_returned
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, keys, places = [], [], [], []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                hashes = word_hashes(text.as_py() or b"")
                key, place = seed_hashes(hashes, masks(len(hashes)))
                if bitmap is not None:
                    slot = key & (BITMAP_BITS - 1)
                    hit = (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                    key, place = key[hit], place[hit]
                if len(key):
                    ids.append(i)
                    words.append((hashes >> np.uint64(32)).astype("<u4").tobytes())
                    keys.append(key)
                    places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(words, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                names=["id", "words", "keys", "places"],
            )

    return texts.mapInArrow(seeds, "id long, words binary, keys array<long>, places array<long>")


def hash_bitmap(keys: DataFrame) -> np.ndarray:
    """The bit map of a table of hashes ``key``; the driver gets at most one row for each of its 64-bit words."""
    slot = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1))
    word = F.shiftright(slot, 6).alias("word")
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")
    rows = keys.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bits")).collect()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype="<i8")
    for at, bits in rows:
        bitmap[at] = bits
    return bitmap.view(np.uint8)


def equal_stretch(document: np.ndarray, item: np.ndarray, shift: int, stretch: int, share: float) -> tuple[int, int, int] | None:
    """Where the item lies in the document when its words are moved by ``shift``: start, length, equal words.

    None unless some stretch of consecutive words agrees in the given share.
    """
    first, last = max(0, -shift), min(len(item), len(document) - shift)
    equal = document[first + shift : last + shift] == item[first:last]
    size = min(stretch, len(item))
    if len(equal) < size:
        return None
    total = np.concatenate([[0], np.cumsum(equal)])
    good = np.flatnonzero(total[size:] - total[:-size] >= share * size)
    if not len(good):
        return None
    start, end = int(good[0]), int(good[-1]) + size
    agreed = np.flatnonzero(equal[start:end])
    start, end = start + int(agreed[0]), start + int(agreed[-1]) + 1
    return first + shift + start, end - start, int(equal[start:end].sum())


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    stretch: int = STRETCH_WORDS,
    share: float = EQUAL_SHARE,
) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, n_equal, text_hash``: one row for each place where an item shows.

    An overlap needs a stretch of ``stretch`` words (the whole item if it is
    shorter) of which ``share`` agree. Items under 8 words count only word for
    word, as more would be chance. Null texts are left out. Items with the same
    text count as one, under their smallest id, which is null if none has an id.
    ``text_hash`` is the xxhash64 of the document's text, by which rows without
    a doc_id can be found too.
    """
    spark = documents.sparkSession
    named = benchmark.where("text is not null").groupBy(F.xxhash64("text").alias("item")).agg(
        F.min("item_id").cast("long").alias("item_id"), F.min("text").cast("binary").alias("text")
    )
    named = reliable_checkpoint(named)
    items = reliable_checkpoint(seeded(named.select(F.col("item").alias("id"), "text"), lambda n: item_masks(n, masks)))
    lengths = items.select(F.least(F.length("words") / 4, F.lit(STRETCH_WORDS)).cast("int")).distinct().collect()
    used = tuple(sorted({mask for (n,) in lengths for mask in item_masks(n, masks)}))
    item_keys = items.select(F.col("id").alias("item"), F.arrays_zip("keys", "places").alias("seeds"))
    item_keys = item_keys.select("item", F.inline("seeds").alias("key", "item_place"))

    path = work_path(spark, "benchmark-seeds")
    hashed = documents.select(F.xxhash64("text").alias("id"), F.col("text").cast("binary")).where("text is not null")
    seeded(hashed, lambda n: used, hash_bitmap(item_keys)).write.parquet(path)
    suspects = spark.read.parquet(path).dropDuplicates(["id"])  # copies of a text are compared once

    hits = suspects.select("id", F.inline(F.arrays_zip("keys", "places")).alias("key", "place"))
    aligned = hits.join(item_keys, "key").select("id", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    pairs = aligned.join(suspects.select("id", "words"), "id").join(
        items.select(F.col("id").alias("item"), F.col("words").alias("item_words")), "item"
    )

    @memory_returned
    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("text_hash", "item", "start_word", "n_words", "n_equal")])
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                words, item = (np.frombuffer(row[c], dtype="<u4") for c in ("words", "item_words"))
                if place := equal_stretch(words, item, row["shift"], stretch, share):
                    found.append((row["id"], row["item"], *place))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 5, schema=schema)

    shown = pairs.mapInArrow(overlaps, "text_hash long, item long, start_word long, n_words long, n_equal long")
    ids = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    shown = shown.join(named.select("item", "item_id"), "item")
    return ids.join(shown, "text_hash").select("doc_id", "item_id", "start_word", "n_words", "n_equal", "text_hash")


def bare_words(text: Column) -> Column:
    """The words of a text in lower case, without ASCII punctuation, with single spaces."""
    marks = "[" + re.escape(PUNCTUATION.decode()) + "]"
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), marks, ""), r"[\x20\x09-\x0D]+", " "))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that show no benchmark item, with all their columns.

    An item under 8 words, such as "the", stands in many texts by chance. It
    takes out only documents in which it fills a line by itself;
    ``benchmark_overlaps`` lists all places.
    """
    spoken = benchmark.withColumn("bare_item", bare_words(F.col("text")))
    short = F.size(F.split("bare_item", " ")) < LEAST_MASKED_WORDS
    leaked = benchmark_overlaps(documents, spoken.where(~short)).select(F.col("text_hash").alias("leaked_text_hash"))
    short_items = reliable_checkpoint(spoken.where(short & (F.col("bare_item") != "")).select(F.xxhash64("bare_item").alias("line_hash")).distinct())
    if not short_items.isEmpty():
        lines = documents.select(F.xxhash64("text").alias("leaked_text_hash"), F.explode(F.split("text", "\n")).alias("line"))
        bare = lines.select("leaked_text_hash", bare_words(F.col("line")).alias("bare_line"))
        few_words = bare.where((F.col("bare_line") != "") & (F.size(F.split("bare_line", " ")) < LEAST_MASKED_WORDS))
        alone = few_words.join(short_items, F.xxhash64("bare_line") == F.col("line_hash"), "left_semi")
        leaked = leaked.unionByName(alone.select("leaked_text_hash"))
    return documents.join(leaked.distinct(), F.xxhash64(documents["text"]) == leaked["leaked_text_hash"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where items of the benchmark table show in the documents table, to keep them out of training data."""
    return benchmark_overlaps(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK)).drop("text_hash")
