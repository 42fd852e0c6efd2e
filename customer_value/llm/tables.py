"""Reading the corpus tables and passing text columns to Python tasks."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"

WHITE_SPACE = re.compile(rb"[ \t-\r]")
#: A long text is worked through in slices of about so many characters or bytes.
SLICE_SIZE = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def memory_returned(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same task over batches, which at its end gives the memory it has freed back to the system.

    A Python worker stays for later tasks, and its allocators would keep the
    space of whole batches of texts for them, beside what the executor needs.
    """

    @wraps(task)
    def returning(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.pythonapi, "malloc_trim", None):  # only Linux's usual C library has it
            trim(0)

    return returning


def id_fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document lies in ``fold``; false for a null id."""
    return F.coalesce(id_fold(doc_id, folds) == fold, F.lit(False))


def cut_between(text, gap: re.Pattern = WHITE_SPACE, size: int = SLICE_SIZE) -> Iterator:
    """The whole text in slices of at least ``size`` characters, each cut where ``gap`` matches."""
    at = 0
    while at < len(text):
        found = gap.search(text, at + size)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end
