"""Connected components of an edge table by alternating large-star and small-star steps.

Each step replaces a node's edges by edges to the smallest node next to it
(large-star: for its larger neighbours; small-star: for its smaller ones and
itself), which keeps what is connected and ends with every node tied to the
smallest of its component. All steps are joins and aggregates of edge rows, so
nothing is gathered in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.session import reliable_checkpoint


def large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    tied = down.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest node.

    Edges may repeat and may tie a node to itself; such a node alone is not
    returned. An empty edge table gives an empty result.
    """
    edges = reliable_checkpoint(edges.where("a <> b").select("a", "b").distinct())
    fingerprint = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(*fingerprint).first()
    while before[0]:
        edges = reliable_checkpoint(small_star(large_star(edges)))
        now = edges.agg(*fingerprint).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connecting_pairs(n: int, linked: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` pairs that connect all members connected by links; ``linked(i)`` lists those linked with i.

    A member needs no look-up of its own while it belongs to the largest group:
    a link from there to a member outside shows when that one is looked up.
    """
    root = np.arange(n)
    looked_up = np.zeros(n, dtype=bool)
    ones, others = [root[:0]], [root[:0]]
    largest = 0
    while len(waiting := np.flatnonzero(~looked_up & (root != largest))):
        for i in waiting.tolist():
            if root[i] == largest:
                continue
            looked_up[i] = True
            found = linked(i)
            roots, at = np.unique(root[found], return_index=True)
            new = roots != root[i]
            if new.any():
                ones.append(np.full(int(new.sum()), i))
                others.append(found[at[new]])
                roots = np.append(roots, root[i])
                root[np.isin(root, roots)] = roots[0]
                if largest in roots:
                    largest = roots[0]
        largest = np.bincount(root).argmax()
    return np.concatenate(ones), np.concatenate(others)
