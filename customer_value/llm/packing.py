"""Packs token pieces of documents into fixed windows with little padding.

A document longer than a window fills whole windows first; what remains is one
piece shorter than a window. Only the histogram of those lengths matters for
packing: non-negative least squares finds how often each shallow combination
of two or three lengths that exactly fills a window should be used, the counts
are rounded down to what the histogram holds, and the pieces left over are
packed greedily, longest first. The plan is a small table (its size depends on
the window, not on the number of documents); Spark ranks the pieces of each
length and looks up their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from customer_value.llm.byte_bpe import default_tokenizer, encoder, text_slices
from customer_value.llm.tables import DOCUMENTS, memory_returned, read_table
from customer_value.session import reliable_checkpoint

WINDOW = 2048
END_ID = 1
SWEEPS = 60
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(
    documents: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, window: int = WINDOW
) -> DataFrame:
    """Pieces of at most ``window`` ids of every document; ``ids`` holds them as little-endian 32-bit numbers.

    A null text is empty: its one piece is the end id. Repeated rows give
    repeated pieces.
    """
    tokenizer = tokenizer or default_tokenizer()

    @memory_returned
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for doc_ids, texts in text_slices(batches, ("doc_id", "text")):
            ids, counts = encode.encode([t or "" for t in texts])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            first = np.cumsum(counts) - counts
            parts = -(-counts // window)
            doc = np.repeat(np.arange(len(counts)), parts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
            length = np.minimum(window, counts[doc] - start)
            raw, at = ids.tobytes(), first[doc] + start
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_ids[d] for d in doc], pa.int64()),
                    pa.array(start),
                    pa.array(length),
                    pa.array(counts[doc]),
                    pa.array([raw[4 * a : 4 * (a + n)] for a, n in zip(at.tolist(), length.tolist())], pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def filling_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Combinations of two or three of the given lengths that add up to the window, 0 for none.

    Every pair is listed, and for every length the triples with the lengths
    near an even split of the rest.
    """
    there = np.zeros(window + 1, dtype=bool)
    there[lengths] = True
    found = {(window - n, n, 0) for n in lengths.tolist() if 2 * n <= window and there[window - n]}
    for a in lengths.tolist():
        rest = window - a
        for b in range(rest // 2, max(0, rest // 2 - 24), -1):
            if b and there[b] and there[rest - b]:
                found.add(tuple(sorted((a, b, rest - b), reverse=True)))
    return np.array(sorted(found, reverse=True), dtype=np.int64).reshape(-1, 3)


def nonnegative_least_squares(combinations: np.ndarray, histogram: np.ndarray, sweeps: int = SWEEPS) -> np.ndarray:
    """Repeat counts x >= 0 for which the combinations use the histogram up as well as they can.

    Minimises the squared difference between used and available pieces over
    all lengths by coordinate descent.
    """
    counts = np.zeros(len(combinations))
    left = histogram.astype(float)
    left[0] = 0.0
    columns = [np.unique(c[c > 0], return_counts=True) for c in combinations]
    columns = [(n.tolist(), uses.tolist(), float((uses**2).sum())) for n, uses in columns]
    left = left.tolist()
    for _ in range(sweeps):
        moved = 0.0
        for k, (lengths, uses, norm) in enumerate(columns):
            step = sum(u * left[n] for n, u in zip(lengths, uses)) / norm
            step = max(step, -counts[k])
            if step:
                counts[k] += step
                for n, u in zip(lengths, uses):
                    left[n] -= u * step
                moved = max(moved, abs(step))
        if moved < 0.25:
            break
    return counts


def packing_plan(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Window contents (lengths, longest first) and how many windows have them; every piece is placed once."""
    left = histogram.astype(np.int64).copy()
    plan = []
    combinations = filling_combinations(np.flatnonzero(left), window)
    wanted = nonnegative_least_squares(combinations, left)
    for k in np.argsort(-wanted, kind="stable"):
        content = [int(n) for n in combinations[k] if n]
        uses = {n: content.count(n) for n in content}
        repeats = min(int(wanted[k]), *(int(left[n]) // u for n, u in uses.items()))
        if repeats > 0:
            plan.append((tuple(content), repeats))
            for n, u in uses.items():
                left[n] -= u * repeats
    while (lengths := np.flatnonzero(left)).size:
        content, space = [], window
        while (fits := lengths[(lengths <= space)]).size:
            n = int(fits[-1])
            taken = min(space // n, int(left[n]))
            content += [n] * taken
            space -= n * taken
            lengths = fits[fits < n]
        uses = {n: content.count(n) for n in content}
        repeats = min(int(left[n]) // u for n, u in uses.items())
        plan.append((tuple(content), repeats))
        for n, u in uses.items():
            left[n] -= u * repeats
    return plan


def plan_places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, ranges of ranks and the windows they go to.

    A row is (length, first rank, end rank, copies per window, first window, offset of the first copy).
    """
    places, ranks, window = [], {}, 0
    for content, repeats in plan:
        offset = 0
        for n in dict.fromkeys(content):
            copies = content.count(n)
            first = ranks.get(n, 0)
            ranks[n] = first + copies * repeats
            places.append((n, first, ranks[n], copies, window, offset))
            offset += n * copies
        window += repeats
    return places


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in a column ``rank``.

    The pieces of one length are dealt into as many groups as the session has
    shuffle partitions, so a length that very many documents share is not
    numbered in one task.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("piece_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = dealt.groupBy("length", "piece_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("piece_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "piece_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "piece_group").orderBy("doc_id", "start")
    numbered = dealt.withColumn("place", F.row_number().over(order) - 1)
    return (
        numbered.join(starts, ["length", "piece_group"])
        .withColumn("rank", F.col("before") + F.col("place"))
        .drop("piece_group", "before", "place")
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns doc_id, start and length.

    Other columns pass through, for example the ids themselves. Full windows
    and shorter pieces share one numbering of sequences. An empty table stays
    empty. Pieces are read several times, so they are written down first.
    """
    spark = pieces.sparkSession
    pieces = reliable_checkpoint(pieces)
    histogram = np.zeros(window + 1, dtype=np.int64)
    for n, count in pieces.groupBy("length").agg(F.count("*")).collect():  # at most ``window`` rows
        histogram[n] = count
    full, histogram[window] = int(histogram[window]), 0
    places = [(window, 0, full, 1, 0, 0)] if full else []
    places += [(n, a, b, m, w + full, o) for n, a, b, m, w, o in plan_places(packing_plan(histogram, window))]
    table = spark.createDataFrame(
        places, "length long, first_rank long, end_rank long, copies long, first_window long, first_offset long"
    )
    ranked = ranked_by_length(pieces)
    nth = F.col("rank") - F.col("first_rank")
    return (  # the table's size depends on the window alone, and full windows, often most pieces, share one length
        ranked.join(F.broadcast(table), "length")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
        .withColumn("sequence_id", F.col("first_window") + F.floor(nth / F.col("copies")).cast("long"))
        .withColumn("offset", F.col("first_offset") + F.pmod(nth, F.col("copies")) * F.col("length"))
        .drop("rank", "first_rank", "end_rank", "copies", "first_window", "first_offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents table goes in the training sequences, with a digest of its ids."""
    pieces = token_pieces(read_table(spark, folder, DOCUMENTS))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
