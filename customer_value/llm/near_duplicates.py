"""Groups of near-duplicate documents: MinHash banding, exact confirmation, connected components.

1. A task turns each text into its set of 5-word shingles, the minima of many
   universal hash functions over it, and one key for each band of minima.
2. Documents with equal sets are one class, represented by one of its rows. Rows
   are told apart by a hash of all their columns, as ids may be null or repeat.
3. Classes that share a band key may be alike. A part of their minima, the
   signature, estimates how alike they are, and those clearly apart, which met
   by chance, are parted again. What remains connected is a cluster, outside
   which no link can lie. A key that many classes share is compared in pairs of
   blocks, and gives only as many links as connect them.
4. Within a cluster, full shingle sets confirm the links. A large cluster is
   cut into blocks and every two blocks are compared in a task of their own, so
   memory is bounded and no link is lost.
5. Confirmed links give the components.

With 70 bands of 6 minima, two documents at a similarity of exactly 0.75 share
no key with a probability of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.components import connected_components, connecting_pairs
from customer_value.llm.tables import DOCUMENTS, memory_returned, read_table
from customer_value.session import reliable_checkpoint, work_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 70
BAND_MINIMA = 6
#: Bytes of a signature, one for each of as many minima, and the least share of equal bytes for a candidate.
#: At a similarity of 0.75, a share of half lies over six standard deviations below the expected one.
SIGNATURE_BYTES = 128
CANDIDATE_SHARE = 0.5
#: Signatures of one key that a task compares at a time.
BLOCK_SIGNATURES = 1 << 14
#: Shingles that one comparison holds in memory, about.
BLOCK_SHINGLES = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text, A-Z in lower case.

    Words are parted by ASCII white space. A text with fewer words than a
    shingle has its whole sequence as its only shingle; one without words has none.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    count = len(tokens) - size + 1
    joined = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        joined = joined * _MIX + hashes[k : k + count]
    return np.unique(mixed(joined))


class BandKeys:
    """Band keys of shingle sets by ``bands * minima`` universal hash functions."""

    def __init__(self, bands: int = BANDS, minima: int = BAND_MINIMA) -> None:
        draw = np.random.default_rng(20)
        self.shape = (bands, minima)
        self.factor = draw.integers(0, 1 << 31, bands * minima, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.shift = draw.integers(0, 1 << 32, bands * minima, dtype=np.uint32)[:, None]
        self.band = mixed(np.arange(1, bands + 1, dtype=np.uint64) * _MIX)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(values), 256):  # a chunk's products stay in the processor's cache
            products = self.factor * values[at : at + 256]
            products += self.shift
            np.minimum(least, products.min(axis=1), out=least)
        return least

    def keys(self, minima: np.ndarray) -> np.ndarray:
        least = minima.reshape(self.shape).astype(np.uint64)
        keys = self.band.copy()
        for k in range(self.shape[1]):
            keys = mixed(keys * _MIX + least[:, k])
        return keys.view(np.int64)


def hashed_rows(documents: DataFrame) -> DataFrame:
    """``doc_id, row_hash, text`` of each document; only rows that are equal in all columns share a hash."""
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64(*documents.columns).alias("row_hash"), F.col("text").cast("binary"))


def document_signatures(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row_hash, n_shingles, set_hash, bands, signature`` of each document.

    Null and wordless texts have no hash, no bands and no signature.
    """

    @memory_returned
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = BandKeys()
        for batch in batches:
            sizes, hashes, bands, marks = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py() or b"", words)
                sizes.append(len(shingles))
                hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                minima = make.minima(shingles) if len(shingles) else None
                bands.append([] if minima is None else make.keys(minima))
                marks.append(None if minima is None else minima[:SIGNATURE_BYTES].astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_hash"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                names=["doc_id", "row_hash", "n_shingles", "set_hash", "bands", "signature"],
            )

    return hashed_rows(documents).mapInArrow(signatures, "doc_id long, row_hash long, n_shingles long, set_hash binary, bands array<long>, signature binary")


def confirmed_links(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """For each set, the first member of its component when sets with enough in common are linked.

    Sets are looked up in an index of the shingles that several hold. A set
    needs no look-up of its own while it belongs to the largest component: a
    link from there to a set outside shows when that one is looked up.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[shingle] > 1
    owner, shingle = owner[shared], shingle[shared]
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    count = np.bincount(shingle, minlength=len(holders))
    begin = np.cumsum(count) - count
    first = np.searchsorted(owner, np.arange(n + 1))
    root = np.arange(n)
    looked_up = np.zeros(n, dtype=bool)
    while True:
        largest = np.bincount(root, minlength=n).argmax()
        waiting = np.flatnonzero(~looked_up & (root != largest))
        if not len(waiting):
            return root
        for i in waiting:
            if root[i] == largest:
                continue
            looked_up[i] = True
            mine = shingle[first[i] : first[i + 1]]
            length = count[mine]
            after = np.cumsum(length)
            if not len(after):
                continue
            holding = by_shingle[np.repeat(begin[mine] - after + length, length) + np.arange(after[-1])]
            common = np.bincount(holding, minlength=n)
            linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
            roots = np.unique(root[np.append(linked, i)])
            if len(roots) > 1:
                merged = np.isin(root, roots)
                root[merged] = roots[0]
                if largest in roots:
                    largest = roots[0]


def candidate_links(keys: DataFrame, signatures: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all rows ``(row_hash, key)`` with one key and signatures that are near enough."""
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int")
    members = keys.join(shared, "key").select("row_hash", "key", F.explode(block_pairs(F.col("row_hash"), blocks)).alias("block"))

    @memory_returned
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids, marks = None, [], []

        def found() -> pa.RecordBatch:
            rows, signature = np.array(ids), np.frombuffer(b"".join(marks), np.uint8).reshape(len(ids), -1)
            least = CANDIDATE_SHARE * signature.shape[1]
            ends = connecting_pairs(len(ids), lambda i: np.flatnonzero((signature == signature[i]).sum(axis=1) >= least))
            return pa.RecordBatch.from_arrays([pa.array(rows[e], pa.int64()) for e in ends], names=["a", "b"])

        for batch in batches:
            for key, block, row_hash, mark in zip(*(batch.column(c).to_pylist() for c in ("key", "block", "row_hash", "signature"))):
                if (key, block) != name:
                    if len(ids) > 1:
                        yield found()
                    name, ids, marks = (key, block), [], []
                ids.append(row_hash)
                marks.append(mark)
        if len(ids) > 1:
            yield found()

    grouped = members.join(signatures, "row_hash").repartition("key", "block").sortWithinPartitions("key", "block")
    return grouped.mapInArrow(links, "a long, b long")


def block_pairs(row_hash: Column, blocks: Column) -> Column:
    """The comparisons that a row takes part in when every two blocks meet in one, named by both their numbers."""
    own = F.pmod(F.xxhash64(row_hash), blocks).cast("int")
    return F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other).cast("long") * blocks + F.greatest(own, other)
    )


def cluster_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` among the rows ``(cluster, block, row_hash, text)`` of each cluster and block."""

    @memory_returned
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def found() -> pa.RecordBatch:
            root = confirmed_links(sets, percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            node = np.array(ids, dtype=np.int64)
            tied = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["a", "b"])

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("cluster", "block", "row_hash", "text")))
            for cluster, block, row_hash, text in rows:
                if (cluster, block) != key:
                    if len(ids) > 1:
                        yield found()
                    key, ids, sets = (cluster, block), [], []
                if ids and ids[-1] == row_hash:  # a repeated row
                    continue
                ids.append(row_hash)
                sets.append(shingle_set(text, words))
        if len(ids) > 1:
            yield found()

    grouped = members.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "row_hash")
    return grouped.mapInArrow(links, "a long, b long")


def grouped_rows(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, row_hash, n_shingles, component_id, kept`` of each row; see ``near_duplicate_groups``."""
    spark = documents.sparkSession
    path = work_path(spark, "signatures")
    document_signatures(documents, words).withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    signed = spark.read.parquet(path)
    with_words = signed.where("set_hash is not null")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash", "row_number")
    classes = with_words.groupBy("set_hash").agg(
        F.min("row_hash").alias("class_id"), F.max("n_shingles").alias("n"), F.min(order).alias("first")
    )

    chosen_rows = with_words.join(classes.select(F.col("class_id").alias("row_hash")), "row_hash", "left_semi").dropDuplicates(["row_hash"])
    keys = chosen_rows.select("row_hash", F.explode("bands").alias("key"))
    candidates = candidate_links(keys, chosen_rows.select("row_hash", "signature"))
    clusters = connected_components(candidates).select(F.col("node").alias("row_hash"), F.col("component").alias("cluster"))

    sized = clusters.join(classes.select(F.col("class_id").alias("row_hash"), "n"), "row_hash")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    pairs = block_pairs(F.col("row_hash"), F.col("blocks"))
    placed = clusters.join(blocks, "cluster").select("row_hash", "cluster", F.explode(pairs).alias("block"))
    members = hashed_rows(documents).where("text is not null").join(placed, "row_hash")
    groups = connected_components(cluster_links(members, words, percent))

    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "set_hash", "first", F.coalesce("component", "class_id").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    chosen = named.drop("first").join(firsts, "component").select("set_hash", "first")
    alone = F.col("first").isNull()
    return signed.join(chosen, "set_hash", "left").select(
        "doc_id", "row_hash", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("row_number") == F.col("first.row_number"))).alias("kept"),
    )


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the shingles they share are at least ``percent``
    of all their shingles. ``component_id`` is the smallest doc_id that links
    lead to, null if they all are, and one row of that id is kept. Texts
    without words are linked with nothing. Every row counts by itself, also if
    its doc_id is null or repeats.
    """
    return grouped_rows(documents, words, percent).drop("row_hash")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table and the one document of each that training keeps."""
    return near_duplicate_groups(read_table(spark, folder, DOCUMENTS))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    rows = grouped_rows(documents, SHINGLE_WORDS, SIMILAR_PERCENT)
    counted = rows.groupBy("row_hash").agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
    dropped = reliable_checkpoint(counted.where("not all_stay").select(F.col("row_hash").alias("dropped_row"), "one_stays"))
    row_hash = F.xxhash64(*documents.columns)
    rest = documents.join(dropped, row_hash == dropped["dropped_row"], "left_anti")
    repeated = dropped.where("one_stays")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(documents.join(repeated, row_hash == repeated["dropped_row"], "left_semi").distinct())
