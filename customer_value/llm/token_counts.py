"""Counts tokens without producing them: byte-pair merging with a heap and a linked list.

A word starts as its bytes. The adjacent pair with the lowest merge rank is
popped from a heap and joined in a linked list, again and again; every merge
removes one symbol, so the count is the number of bytes minus the merges.
Each task remembers the counts of the words it has met (a bounded memory), so
the merging runs once for each distinct word.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.byte_bpe import byte_symbols, default_tokenizer, piece_text, split_pieces
from customer_value.llm.tables import DOCUMENTS, read_table

TOKEN_LIMIT = 512
MAX_WORDS = 2_000_000
#: Longer pieces, such as whole paragraphs without spaces, hardly come again.
LONGEST_KEPT = 100
#: How byte-level BPE vocabularies of this family cut a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class MergeCounter(dict):
    """Token counts by text piece, worked out when a piece is first asked for."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in config["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.words = regex.compile(WORD_PATTERN)
        added = [regex.escape(t["content"]) for t in config.get("added_tokens", [])]
        self.added = regex.compile("|".join(added)) if added else None

    def __missing__(self, piece: str) -> int:
        count = sum(map(self.merged_length, self.words.findall(piece_text(piece))))
        if len(piece) <= LONGEST_KEPT:
            self[piece] = count
        return count

    def merged_length(self, word: str) -> int:
        """Symbols left of one word when no adjacent pair has a merge any more."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode()]
        size = len(symbols)
        if size < 2:
            return size
        ranks, after, before = self.ranks, list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [
            (rank, i, pair)
            for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None
        ]
        heapq.heapify(heap)
        left = size
        while heap:
            _, i, (a, b) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= size or symbols[j] != b:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = a + b, None
            left -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                pair = (symbols[i], symbols[k])
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, i, pair))
            h = before[i]
            if h >= 0:
                pair = (symbols[h], symbols[i])
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, h, pair))
        return left

    def count(self, text: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        if self.added is None or not self.added.search(text):
            return self._count_plain(text)
        parts = self.added.split(text)  # an added token is one token wherever its string stands
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        return sum(map(self.__getitem__, split_pieces(text)))


@lru_cache(maxsize=2)
def counter(path: str) -> MergeCounter:
    """The counter of a tokenizer file, kept for all tasks of a Python worker."""
    return MergeCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column as the byte-level BPE file ``tokenizer`` cuts it; null counts as empty."""

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counter(tokenizer)
        for texts in parts:
            yield pd.Series([counts.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(
    documents: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens, and whether they exceed ``limit``.

    A null text counts as empty (0 bytes, 0 tokens). Repeated rows are counted
    one by one, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer or default_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table, to budget training data before encoding it."""
    return count_tokens(read_table(spark, folder, DOCUMENTS))
