"""The documents that match each query text best, by exact search in sparse ball trees.

A document is a sparse vector over the terms that queries ask for, with values
that grow with a term's occurrences and fall with the document's length. Its
score for a query is the inner product with the query's term weights, in whole
numbers.

1. One pass over the texts counts their terms; all later steps read this table.
2. Numbers of documents per term give the weights.
3. A task gathers documents up to a fixed number of entries and puts them into a
   ball tree: each node knows the centroid and the radius of its documents. No
   score below a node exceeds the query's product with the centroid plus its
   length times the radius, so subtrees are visited best-first until none can
   reach the best documents found so far. The bound is rounded up. As texts lie
   far apart in most terms that a query doesn't ask for, a node also knows how far
   its documents go in each single term; the lower bound of the two counts.
4. Each task returns its best documents for each query; the best of those remain.

Queries are taken in blocks, so what a task holds doesn't grow with their number.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from customer_value.llm.tables import BENCHMARK, DOCUMENTS, cut_between, read_table
from customer_value.session import work_path

TOP = 10
#: Characters of query text in a block, about.
BLOCK_CHARACTERS = 1_000_000
#: Entries (a document and a term) of a ball tree, and documents in a leaf.
TREE_ENTRIES = 1 << 20
LEAF_DOCUMENTS = 64
NO_ID = np.iinfo(np.int64).max
#: ASCII characters other than letters and digits part terms; A-Z count as a-z.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_BLANK = re.compile(rb" ")


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in slices."""
    for part in cut_between(text.translate(TERM_BYTES), _BLANK):
        yield part.split()


class QueryBlock:
    """Queries ``(item_id, text)`` as term numbers and how often each term stands in a query."""

    def __init__(self, queries: list[tuple[int | None, str | None]]) -> None:
        self.item_ids = [item for item, _ in queries]
        self.numbers: dict[bytes, int] = {}
        self.terms: list[tuple[np.ndarray, np.ndarray]] = []
        for _, text in queries:
            terms = [t for part in text_terms((text or "").encode()) for t in part]
            numbers = [self.numbers.setdefault(t, len(self.numbers)) for t in terms]
            self.terms.append(np.unique(np.array(numbers, dtype=np.int64), return_counts=True))


def term_table(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of each document; only numbered terms are listed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, counts = [], [], []
            for text in batch.column("text"):
                total, found = 0, [np.empty(0, np.int64)]
                for part in text_terms(text.as_py() or b""):
                    total += len(part)
                    found.append(np.fromiter(map(numbers.get, part, repeat(-1)), np.int64, len(part)))
                found = np.concatenate(found)
                listed, times = np.unique(found[found >= 0], return_counts=True)
                totals.append(total)
                terms.append(listed)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n_terms", "terms", "counts"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def entry_values(counts: np.ndarray, n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """A term's value in a document by its count there and the document's length."""
    length = 25 + 75 * n_terms * documents // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class BallTree:
    """Sparse rows in nested balls; rows are ``terms[at[i]:at[i + 1]]`` with ``values`` and are never empty."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int) -> None:
        self.width = width
        begins = np.cumsum(lengths) - lengths
        squares = np.add.reduceat(values.astype(float) ** 2, begins)
        order, self.nodes, centres, radii = [], [], [], []
        waiting = [(np.arange(len(doc_ids)), -1)]
        while waiting:  # a node's rows, and the node above it
            rows, above = waiting.pop()
            entries, first = entries_of(rows, begins, lengths)
            row_terms, row_values = terms[entries], values[entries].astype(float)
            by_term = np.argsort(row_terms, kind="stable")
            held, begin = np.unique(row_terms[by_term], return_index=True)
            centre = np.zeros(width)
            centre[held] = np.add.reduceat(row_values[by_term], begin) / len(rows)
            apart = self._distances(centre, row_terms, row_values, first, squares[rows])
            node = len(self.nodes)
            centres.append((held, centre[held], np.maximum.reduceat(values[entries][by_term], begin)))
            radii.append(math.sqrt(apart.max()))
            leaf = len(rows) <= LEAF_DOCUMENTS or apart.max() <= 1e-6 * squares[rows].max()
            self.nodes.append([above, len(order), len(order) + len(rows) if leaf else -1])
            if leaf:
                order.extend(rows.tolist())
                continue
            one = self._row(rows[apart.argmax()], begins, lengths, terms, values)
            far = self._distances(one, row_terms, row_values, first, squares[rows])
            other = self._row(rows[far.argmax()], begins, lengths, terms, values)
            side = np.argsort(np.add.reduceat(row_values * (one - other)[row_terms], first), kind="stable")
            waiting += [(rows[side[: len(rows) // 2]], node), (rows[side[len(rows) // 2 :]], node)]
        rows = np.array(order)
        entries, self.first = entries_of(rows, begins, lengths)
        self.first = np.append(self.first, len(entries))
        self.doc_ids, self.terms, self.values = doc_ids[rows], terms[entries], values[entries]
        self.radii = np.array(radii)
        self.centre_terms, self.centre_values, self.highest = map(np.concatenate, zip(*centres))
        self.centre_first = np.cumsum([0] + [len(t) for t, _, _ in centres])[:-1]
        self.below: list[list[int]] = [[] for _ in self.nodes]
        for node, (above, _, _) in enumerate(self.nodes[1:], 1):
            self.below[above].append(node)

    def _row(self, row, begins, lengths, terms, values) -> np.ndarray:
        dense = np.zeros(self.width)
        span = slice(begins[row], begins[row] + lengths[row])
        dense[terms[span]] = values[span]
        return dense

    @staticmethod
    def _distances(centre, row_terms, row_values, first, squares) -> np.ndarray:
        """Squared distances from a centre, rounded up beyond what sums in doubles can be off."""
        square = float(centre @ centre)
        apart = squares - 2 * np.add.reduceat(row_values * centre[row_terms], first) + square
        return np.maximum(apart, 0.0) + 1e-9 * (squares + square)

    def search(self, weights: np.ndarray, norm: float, best: BestDocuments) -> None:
        """Offer every document to ``best`` that could belong there; ``weights`` has the query's weight of each term."""
        asked = weights[self.centre_terms]
        products = np.add.reduceat(asked * self.centre_values, self.centre_first)
        apart = np.add.reduceat(asked * self.highest, self.centre_first)
        bounds = np.minimum((products + norm * self.radii) * (1 + 1e-9) + 1, apart).tolist()
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < best.least:
                return
            _, begin, end = self.nodes[node]
            if end < 0:
                for child in self.below[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            a, b = self.first[begin], self.first[end]
            scores = np.add.reduceat(weights[self.terms[a:b]] * self.values[a:b], self.first[begin:end] - a)
            good = np.flatnonzero(scores >= best.least)
            best.offer(scores[good].tolist(), self.doc_ids[begin + good].tolist())


def entries_of(rows: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of some rows stand, and where each row begins among them."""
    size = lengths[rows]
    first = np.cumsum(size) - size
    return np.repeat(begins[rows] - first, size) + np.arange(int(size.sum())), first


class BestDocuments:
    """The highest scores above 0 with their doc_ids; of equal scores the smallest ids stay."""

    def __init__(self, top: int) -> None:
        self.top, self.heap, self.least = top, [], 1

    def offer(self, scores: list[int], doc_ids: list[int]) -> None:
        for entry in zip(scores, (-d for d in doc_ids)):
            if len(self.heap) < self.top:
                heapq.heappush(self.heap, entry)
            elif entry > self.heap[0]:
                heapq.heapreplace(self.heap, entry)
        if len(self.heap) == self.top:
            self.least = self.heap[0][0]


def best_in_tasks(terms: DataFrame, block: QueryBlock, weights: np.ndarray, documents: int, all_terms: int, top: int) -> DataFrame:
    """``query, item_id, doc_id, score``: the best documents of each task for each query of the block."""
    item_ids, queries = block.item_ids, [(t, weights[t] * n) for t, n in block.terms]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(top) for _ in queries]
        scale = np.zeros(len(weights), dtype=np.int64)
        for parts in gathered(batches):
            n_terms, doc_ids, lengths, numbers, counts = map(np.concatenate, zip(*parts))
            values = entry_values(counts, np.repeat(n_terms, lengths), documents, all_terms)
            tree = BallTree(doc_ids, lengths, numbers, values, len(weights))
            for (asked, weight), found in zip(queries, best):
                if len(asked):
                    scale[asked] = weight
                    tree.search(scale, math.sqrt(float((weight.astype(float) ** 2).sum())), found)
                    scale[asked] = 0
        rows = [(q, item_ids[q], None if -d == NO_ID else -d, s) for q, found in enumerate(best) for s, d in found.heap]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "item_id", "doc_id", "score"])

    return terms.where("size(terms) > 0").mapInArrow(searched, "query long, item_id long, doc_id long, score long")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Arrow batches of the term table as arrays, gathered up to the entries of a ball tree."""
    parts, size = [], 0
    for batch in batches:
        terms, counts = batch.column("terms"), batch.column("counts")
        doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        lengths = np.diff(terms.offsets.to_numpy()).astype(np.int64)
        parts.append((batch.column("n_terms").to_numpy(), doc_ids, lengths, terms.flatten().to_numpy(), counts.flatten().to_numpy()))
        size += int(lengths.sum())
        if size >= TREE_ENTRIES:
            yield parts
            parts, size = [], 0
    if size:
        yield parts


def ranked_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each row ``(item_id, text)`` of the queries.

    Only documents with a score above 0 are ranked; equal scores go by ascending
    doc_id, a null one last. Null texts have no terms. Every row of either table
    counts by itself, also if it repeats. Either table may be empty.
    """
    spark = documents.sparkSession
    length = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-length // BLOCK_CHARACTERS)
    numbered = queries.select(F.col("item_id").cast("long"), "text", F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))).alias("block"))
    found = []
    for number in range(blocks):
        block = QueryBlock([tuple(r) for r in numbered.where(F.col("block") == number).select("item_id", "text").collect()])
        path = work_path(spark, "term-counts")
        term_table(documents, block.numbers).write.parquet(path)
        terms = spark.read.parquet(path)
        with_terms, all_terms = terms.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        holding = np.zeros(len(block.numbers), dtype=np.int64)
        for term, n in terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best_in_tasks(terms, block, weights, with_terms, all_terms or 1, top)
        found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its subject is trained on."""
    return ranked_documents(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK))
