"""Groups of documents with nearly equal SimHash fingerprints, found by the pigeonring rule.

A fingerprint has 64 bits, one for each bit position that is set in over half of
the document's shingle hashes. It is read as a ring of four segments. If two
fingerprints differ in at most three bits, then from some segment on, every
chain of neighbouring segments keeps within its share of those three bits: the
first segment is equal, the first two differ in one bit at most, the first three
in two (Qin and Xiao, "Pigeonring", 2018). So only fingerprints that agree on a
segment and on three quarters of the next one are compared; chains are checked
before the whole distance.

Equal fingerprints count once, however many documents have them. What many
fingerprints share is compared in pairs of blocks, and a comparison returns only
as many links as connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.components import connected_components, connecting_pairs
from customer_value.llm.tables import DOCUMENTS, cut_between, read_table
from customer_value.session import work_path

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_DIFFERENT = 3
SEGMENTS = 4
SEGMENT_BITS = 16
QUARTER_BITS = 4
#: Fingerprints of one key that a task compares at a time; more are compared in pairs of blocks.
BLOCK_FINGERPRINTS = 1 << 14
_BYTE_LOWS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of a UTF-8 text in lower case (A-Z), repeats included, in slices."""
    digest = xxhash.xxh64_intdigest
    kept: list[bytes] = []
    hashed = False
    for part in cut_between(text.lower()):
        tokens = kept + part.split()
        kept = tokens[-words + 1 :] if words > 1 else []
        if len(tokens) < words:
            continue
        line = b" ".join(tokens)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
        begins = np.concatenate([[0], ends[:-1]])[: len(tokens) - words + 1]
        spans = zip(begins.tolist(), (ends[words - 1 :] - 1).tolist())
        yield np.array([digest(line[a:b], HASH_SEED) for a, b in spans], dtype=np.uint64)
        hashed = True
    if kept and not hashed:
        yield np.array([digest(b" ".join(kept), HASH_SEED)], dtype=np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """In how many hashes each of the 64 bits is set; every byte of a word counts up to 255 of them at once."""
    counts = np.zeros((8, 8), dtype=np.int64)  # byte, bit in the byte
    groups = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LOWS, groups)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts.ravel()


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; zero for a text without words."""
    total, counts = 0, np.zeros(64, dtype=np.int64)
    for hashes in shingle_hashes(text, words):
        total += len(hashes)
        counts += bit_counts(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def document_fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of each document, the 64 bits as a signed number."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py() or b"", words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(fingerprints, "doc_id long, fingerprint long")


def turned(fingerprint: Column, segment: int) -> Column:
    """The ring read from a segment on: that segment in the lowest bits, the next one above it."""
    by = SEGMENT_BITS * segment
    if not by:
        return fingerprint
    return F.shiftrightunsigned(fingerprint, by).bitwiseOR(F.shiftleft(fingerprint, 64 - by))


def chain_keys(fingerprint: Column) -> Column:
    """The 16 keys of a fingerprint: a segment with the next one, of which one quarter is left out."""
    keys = []
    for segment in range(SEGMENTS):
        for quarter in range(SEGMENT_BITS // QUARTER_BITS):
            left_out = (1 << QUARTER_BITS) - 1 << SEGMENT_BITS + QUARTER_BITS * quarter
            mask = (1 << 2 * SEGMENT_BITS) - 1 & ~left_out
            name = len(keys) << 2 * SEGMENT_BITS
            keys.append(turned(fingerprint, segment).bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(name)))
    return F.array(*keys)


def near(one: np.uint64, others: np.ndarray, segment: int) -> np.ndarray:
    """Which of the others are linked with one fingerprint by the chains that begin at a segment."""
    differing = one ^ others
    by = SEGMENT_BITS * segment
    if by:
        differing = (differing >> np.uint64(by)) | (differing << np.uint64(64 - by))
    left = np.arange(len(others))
    for length in range(2, SEGMENTS + 1):
        bits = np.uint64((1 << SEGMENT_BITS * length) - 1)
        left = left[np.bitwise_count(differing[left] & bits) <= length * MOST_DIFFERENT // SEGMENTS]
    return left


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values with three differing bits or fewer."""
    keys = fingerprints.select("fingerprint", F.explode(chain_keys(F.col("fingerprint"))).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_FINGERPRINTS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(  # every two blocks meet in one comparison, named by both numbers
        F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other).cast("long") * blocks + F.greatest(own, other)
    )
    members = keys.join(shared, "key").select("key", "fingerprint", F.explode(pairs).alias("block"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        key, parts = None, []

        def found() -> pa.RecordBatch:
            members, segment = np.concatenate(parts).view(np.uint64), key[0] >> 2 * SEGMENT_BITS + 2
            ends = connecting_pairs(len(members), lambda i: near(members[i], members, segment))
            return pa.RecordBatch.from_arrays([pa.array(members[e].view(np.int64)) for e in ends], schema=schema)

        for batch in batches:
            named = np.stack([batch.column(c).to_numpy() for c in ("key", "block")])
            values = batch.column("fingerprint").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (named[:, 1:] != named[:, :-1]).any(axis=0)]))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(values)]):
                now = tuple(named[:, a].tolist())
                if now != key:
                    if sum(map(len, parts)) > 1:
                        yield found()
                    key, parts = now, []
                parts.append(values[a:b])
        if sum(map(len, parts)) > 1:
            yield found()

    grouped = members.repartition("key", "block").sortWithinPartitions("key", "block")
    return grouped.mapInArrow(links, "a long, b long")


def fingerprint_groups(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed), component_id.

    Documents are linked when their fingerprints differ in three bits or fewer;
    ``component_id`` is the smallest doc_id that links lead to, null if they
    all are. Null, empty and wordless texts have fingerprint zero and are linked
    like others. Each repeated row has a row of its own; an empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    path = work_path(spark, "fingerprints")
    document_fingerprints(documents, words).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(classes.select("fingerprint")))
    named = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    chosen = named.join(firsts, "component").select("fingerprint", "component_id")
    return signed.join(chosen, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table in hexadecimal digits, and the group of near copies each belongs to."""
    groups = fingerprint_groups(read_table(spark, folder, DOCUMENTS))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
