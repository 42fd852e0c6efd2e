"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
ODD_TEXTS = [None, "", " \t\n", "one", "Zwölf Boxkämpfer  jagen\nViktor, quer über den Sylter Deich. ", "x" * 5000, "a b\n" * 2000]


def documents(spark, texts, extra: bool = False):
    """A documents table of the texts with ids from 0; ``extra`` adds a column with a clashing name."""
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    return table.selectExpr("*", "'other' as words", "1 as dropped_doc_id") if extra else table


def prose(seed: int, words: int = 120, vocabulary: int = 4000) -> str:
    """Invented words, another text for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "sun", "ve"]) for _ in range(2 + draw.randrange(vocabulary) % 4)) for _ in range(words))
