"""Token ids in compressed shards: a Re-Pair grammar for each shard, with random access.

Re-Pair replaces frequent pairs of adjacent ids by new symbols (nonterminals),
again and again, until no pair is frequent. A shard holds the ids of
consecutive documents: the rules, the length that each rule expands to, the
remaining sequence, and where each document begins in it. A document is
decoded from its own stretch of the sequence and the rules alone.

Frequent pairs are replaced in passes: one pass takes all pairs down to an
eighth of the highest frequency, the more frequent pair first where two
overlap. That needs tens of passes over a shard instead of one per rule. A pair
that is too rare once can never become frequent, so a pass looks only at places
whose pair was frequent enough before or has a new symbol.

Shards are rows of a Parquet table, so that Spark writes and reads them on any
file system and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from customer_value.llm.byte_bpe import default_tokenizer, encoder, text_slices
from customer_value.llm.tables import DOCUMENTS, read_table
from customer_value.session import work_path

SHARD_TOKENS = 1_000_000
END_ID = 2
LEAST_FREQUENT = 16
BUCKET_BITS = 18
#: One pass takes pairs down to this part of the highest frequency.
SPREAD = 8
#: Rows that join a shard together.
SLICE_ROWS = 256
#: Texts are encoded up to MOST_ROWS at once, as their repeated words are looked up once; of long texts
#: only as many as make ENCODED_BYTES, but SLICE_ROWS at least.
MOST_ROWS = 1024
ENCODED_BYTES = 4_000_000
#: Column names and types of a shard; binary columns hold little-endian numbers.
SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, terminals long, width int, doc_ids array<long>, "
    "doc_tokens array<long>, doc_begins array<long>, rules binary, rule_lengths binary, sequence binary"
)


def frequent_pairs(a: np.ndarray, b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs near the highest frequency, by frequency; where they stand with which rank; and where rare pairs stand.

    Counts by hash bucket first. One pair of each full bucket is told by the
    bucket; only other pairs that share it are sorted.
    """
    bits = max(10, min(BUCKET_BITS, len(a).bit_length()))
    bucket = a * np.uint32(0x9E3779B1)
    bucket += b
    bucket *= np.uint32(0x85EBCA77)
    bucket >>= np.uint32(32 - bits)
    bucket = bucket.astype(np.intp)
    counts = np.bincount(bucket, minlength=1 << bits)
    rare = np.flatnonzero((counts < least)[bucket])
    full = counts >= max(least, int(counts.max()) // SPREAD)
    at = np.flatnonzero(full[bucket])
    bucket = bucket[at]
    keys = a[at].astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= b[at]
    owner = np.zeros(1 << bits, dtype=np.uint64)
    owner[bucket] = keys
    number = (np.cumsum(full) - 1)[bucket]
    other = np.flatnonzero(owner[bucket] != keys)
    rest, inverse = np.unique(keys[other], return_inverse=True)
    pairs = owner[full]
    number[other] = len(pairs) + inverse
    pairs = np.concatenate([pairs, rest])
    n = np.bincount(number, minlength=len(pairs))
    order = np.lexsort((pairs, -n))
    order = order[n[order] >= max(least, int(n.max(initial=0)) // SPREAD)]
    rank = np.full(len(pairs), len(pairs))
    rank[order] = np.arange(len(order))
    rank = rank[number]
    chosen = np.flatnonzero(rank < len(order))
    pairs = np.stack([pairs[order] >> np.uint64(32), pairs[order] & np.uint64(0xFFFFFFFF)], axis=1)
    return pairs.astype(np.uint32), at[chosen], rank[chosen], rare


def compress(ids: np.ndarray, terminals: int, least: int = LEAST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The rules (pairs of symbols; rule k stands for ``terminals + k``) and the sequence left.

    Symbol ``terminals - 1`` is a barrier that no rule contains. Symbols keep
    their places; ``after`` and ``before`` lead past those that were replaced.
    """
    barrier, end, unranked = terminals - 1, len(ids), np.iinfo(np.int32).max
    sequence = np.append(ids, barrier).astype(np.uint32)
    after, before = np.arange(1, end + 2), np.arange(-1, end)
    here = np.full(end + 1, unranked, dtype=np.int32)
    left = np.arange(end + 1) < end
    watched = np.zeros(end + 1, dtype=bool)
    watched[:-1] = (sequence[:-1] != barrier) & (sequence[1:] != barrier)
    rules, symbols = [np.empty((0, 2), np.uint32)], terminals
    while len(places := np.flatnonzero(watched)):
        pairs, at, rank, rare = frequent_pairs(sequence[places], sequence[after[places]], least)
        if not len(pairs):
            break
        watched[places[rare]] = False
        at = places[at]
        here[at] = rank
        twins = pairs[:, 0] == pairs[:, 1]
        if twins.any():  # in a run of one symbol, every second position can hold its pair
            run = at[np.flatnonzero(twins[rank])]
            opens = before[run] != np.concatenate([[-2], run[:-1]])
            nth = np.arange(len(run))
            here[run[(nth - nth[opens][np.cumsum(opens) - 1]) % 2 == 1]] = unranked
        mine = here[at]
        chosen = np.flatnonzero((mine < here[after[at]]) & (mine < here[before[at]]))
        here[at] = unranked
        at, rank = at[chosen], rank[chosen]
        good = np.bincount(rank, minlength=len(pairs)) >= 2
        chosen = np.flatnonzero(good[rank])
        at, rank = at[chosen], rank[chosen]
        if not len(at):
            break
        sequence[at] = (np.cumsum(good) - 1 + symbols)[rank]
        second = after[at]
        left[second] = watched[second] = False
        follows = after[second]
        after[at] = follows
        before[follows] = at
        watched[at] = sequence[follows] != barrier
        ahead = before[at]
        watched[ahead] = sequence[ahead] != barrier
        rules.append(pairs[good])
        symbols += len(rules[-1])
    return np.concatenate(rules), sequence[np.flatnonzero(left)]


def rule_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each rule expands to."""
    lengths = np.ones(terminals + len(rules), dtype=np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[terminals + k] = lengths[a] + lengths[b]
    return lengths[terminals:]


def expand(sequence: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    sequence = sequence.astype(np.int64)
    while (compound := sequence >= terminals).any():
        size = 1 + compound
        right = np.cumsum(size) - 1
        out = np.repeat(sequence, size)
        pair = rules[sequence[compound] - terminals]
        out[right[compound] - 1] = pair[:, 0]
        out[right[compound]] = pair[:, 1]
        sequence = out
    return sequence.astype(np.uint32)


def shard_row(part: int, shard: int, doc_ids: list, ids: np.ndarray, counts: np.ndarray, vocabulary: int) -> dict:
    """One shard of whole documents, whose last id (the end id) becomes the barrier symbol."""
    ends = np.cumsum(counts) - 1
    marked = ids.copy()
    marked[ends] = vocabulary
    terminals = vocabulary + 1
    rules, sequence = compress(marked, terminals)
    after = np.flatnonzero(sequence == vocabulary) + 1
    width = 2 if terminals + len(rules) <= 1 << 16 else 4
    return {
        "part": part, "shard": shard, "n_tokens": len(ids), "terminals": terminals, "width": width,
        "doc_ids": doc_ids, "doc_tokens": counts.tolist(), "doc_begins": [0, *after[:-1].tolist()],
        "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": rule_lengths(rules, terminals).astype("<u4").tobytes(),
        "sequence": sequence.astype(f"<u{width}").tobytes(),
    }


def decode_documents(shard: dict, end_id: int, first: int = 0, last: int | None = None) -> Iterator[np.ndarray]:
    """Ids of the documents ``first`` to ``last`` of a shard, decoded from their stretches alone."""
    terminals, begins = shard["terminals"], shard["doc_begins"]
    last = len(begins) if last is None else last
    sequence = np.frombuffer(shard["sequence"], dtype=f"<u{shard['width']}")
    stretch = sequence[begins[first] : begins[last] if last < len(begins) else None].astype(np.int64)
    rules = np.frombuffer(shard["rules"], dtype="<u4").reshape(-1, 2)
    lengths = np.frombuffer(shard["rule_lengths"], dtype="<u4").astype(np.int64)
    table = expand(np.arange(terminals, terminals + len(rules)), rules, terminals)
    begin = np.concatenate([np.arange(terminals), terminals + np.cumsum(lengths) - lengths])
    table = np.concatenate([np.arange(terminals, dtype=np.uint32), table])
    table[terminals - 1] = end_id
    size = np.concatenate([np.ones(terminals, np.int64), lengths])[stretch]
    after = np.cumsum(size)
    ids = table[np.repeat(begin[stretch] - after + size, size) + np.arange(after[-1] if len(after) else 0)]
    at = 0
    for count in shard["doc_tokens"][first:last]:
        yield ids[at : at + count]
        at += count


def write_token_shards(
    documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode all documents and write them in ascending doc_id order as compressed shards.

    A null text is empty and becomes the end id alone. Null ids come first, and
    rows of one id are ordered by their text.
    """
    tokenizer = tokenizer or default_tokenizer()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        vocabulary = max(encode.vocabulary_size, end_id + 1)
        part, shard, held = TaskContext.get().partitionId(), 0, []
        schema = pa.schema(
            [("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("terminals", pa.int64()), ("width", pa.int32())]
            + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "doc_tokens", "doc_begins")]
            + [(c, pa.binary()) for c in ("rules", "rule_lengths", "sequence")]
        )

        def closed() -> pa.RecordBatch:
            doc_ids = [i for ids, _, _ in held for i in ids]
            row = shard_row(part, shard, doc_ids, np.concatenate([x for _, x, _ in held]), np.concatenate([c for _, _, c in held]), vocabulary)
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            rows = max(SLICE_ROWS, min(MOST_ROWS, ENCODED_BYTES * batch.num_rows // max(1, batch.nbytes)))
            for doc_ids, texts in text_slices([batch], ("doc_id", "text"), rows):
                ids, counts = encode.encode([t or "" for t in texts])
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                ends = np.concatenate([[0], np.cumsum(counts)])
                for at in range(0, len(texts), SLICE_ROWS):
                    to = min(at + SLICE_ROWS, len(texts))
                    held.append((doc_ids[at:to], ids[ends[at] : ends[to]], counts[at:to]))
                    if sum(len(x) for _, x, _ in held) >= shard_tokens:
                        yield closed()
                        shard, held = shard + 1, []
        if held:
            yield closed()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str, end_id: int = END_ID) -> DataFrame:
    """One row per document of the written shards: doc_id, start (ids before it), n_tokens, ids (binary).

    Parts follow each other in doc_id order. Their totals, one number for each
    written part, are summed on the driver; all else stays in the tasks.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, before = [], 0
    for part, n in totals:
        starts.append((part, before))
        before += n
    offsets = spark.createDataFrame(starts, "part int, part_start long")
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)).alias("shard_start"))
        .join(offsets, "part")
        .select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                counts = np.array(row["doc_tokens"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + np.cumsum(counts) - counts),
                        pa.array(counts),
                        pa.array([x.astype("<u4").tobytes() for x in decode_documents(row, end_id)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return shards.join(places, ["part", "shard"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as compressed token shards, read them back, and digest what they hold.

    The crc32 of each document's ids lets a consumer check a copy of the shards.
    """
    path = work_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, DOCUMENTS), path)
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
