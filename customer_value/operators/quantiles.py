"""Exact and approximate quantiles that stay distributed at any table size.

Exact quantiles use linear interpolation between order statistics: with the
column's ``n`` values sorted as ``x0 <= ... <= x(n-1)`` and ``h = (n-1)p``,
the quantile is ``x[floor h] + (h - floor h)(x[ceil h] - x[floor h])``.

Spark's ``percentile`` aggregate is exact, but it merges a map of every
distinct value into a single task, which a column with one value per
customer would overflow at scale.  :func:`exact_quantiles` instead selects
order statistics by rank:

1. Values become a (column, value, weight) table with one row per distinct
   value.  The aggregation combines map-side, so a value held by a third of
   all rows costs no more than any other.
2. Every open bracket of values is counted.  A bracket with at most
   ``max_group`` distinct values is resolved exactly: a window partitioned by
   bracket accumulates the weights in value order and keeps only the rows
   whose rank range holds a wanted rank.
3. A larger bracket is cut by up to ``fanout`` splitters taken from
   ``percentile_approx`` over its distinct values; each row finds its slice by
   binary search, and only the slices holding wanted ranks stay open.

Only bracket counts, splitters and the selected values reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_GROUP = 200_000
DEFAULT_FANOUT = 1024
APPROX_ACCURACY = 10_000


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def named_columns(columns: Sequence[str] | dict[str, Column]) -> dict[str, Column]:
    """Column names, or a mapping of output names to expressions, as a mapping."""
    if isinstance(columns, dict):
        return dict(columns)
    return {c: F.col(c) for c in columns}


def value_weights(
    df: DataFrame, columns: Sequence[str] | dict[str, Column], weight: str | None = None
) -> DataFrame:
    """(name, v, w): distinct non-null, non-NaN values per column with their row counts.

    ``columns`` are names or a mapping of names to expressions (an expression
    that is null for a row leaves that row out).  ``weight`` names an
    optional column of row multiplicities (default 1).
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("name"), expr.cast("double").alias("v"), w.alias("w"))
                for name, expr in named_columns(columns).items()
            ]
        )
    )
    long = df.select(pairs.alias("p")).select("p.name", "p.v", "p.w")
    long = long.where(_valid(F.col("v")) & (F.col("w") > 0))
    return long.groupBy("name", "v").agg(F.sum("w").alias("w"))


def _bracket_id(brackets: list[tuple[str, float, float]]) -> Column:
    """Index of the bracket (name, lo inclusive, hi exclusive) a row falls in."""
    expr = None
    for i, (name, lo, hi) in enumerate(brackets):
        cond = F.col("name") == F.lit(name)
        if not math.isinf(lo):
            cond = cond & (F.col("v") >= F.lit(lo))
        if not math.isinf(hi):
            cond = cond & (F.col("v") < F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _slice_index(splitters: list[float]) -> Column:
    """Number of splitters <= v, by binary search over a literal sorted array."""
    m = len(splitters)
    steps = max(1, math.ceil(math.log2(m + 1)) + 1)
    arr = "array(" + ",".join(f"{float(s)!r}D" for s in splitters) + ")"
    return F.expr(
        f"""aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', {m}),
              (acc, i) -> IF(acc.lo < acc.hi,
                 IF(element_at({arr}, CAST((acc.lo + acc.hi) div 2 AS INT) + 1) <= v,
                    named_struct('lo', CAST((acc.lo + acc.hi) div 2 AS INT) + 1, 'hi', acc.hi),
                    named_struct('lo', acc.lo, 'hi', CAST((acc.lo + acc.hi) div 2 AS INT))),
                 acc),
              acc -> acc.lo)"""
    )


def order_statistics(
    weights: DataFrame,
    ranks: dict[str, Iterable[int]],
    max_group: int = DEFAULT_MAX_GROUP,
    fanout: int = DEFAULT_FANOUT,
    distinct_counts: dict[str, int] | None = None,
) -> dict[tuple[str, int], float]:
    """Exact ``rank``-th smallest value (0-based, counting weights) per column.

    ``weights`` is a (name, v, w) table as built by :func:`value_weights`;
    ``distinct_counts`` (rows per name), when known, saves the first count.
    """
    # Open brackets: (name, lo, hi, base rank, wanted ranks)
    pending = [
        (name, -math.inf, math.inf, 0, sorted(set(rs))) for name, rs in ranks.items() if rs
    ]
    found: dict[tuple[str, int], float] = {}
    first = True
    while pending:
        spec = [(b[0], b[1], b[2]) for b in pending]
        tagged = weights.withColumn("bid", _bracket_id(spec)).where(F.col("bid").isNotNull())
        if first and distinct_counts is not None:
            sizes = {i: distinct_counts.get(b[0], 0) for i, b in enumerate(pending)}
        else:
            sizes = {
                r["bid"]: r["d"] for r in tagged.groupBy("bid").agg(F.count("*").alias("d")).collect()
            }
        first = False
        small = [i for i in range(len(pending)) if sizes.get(i, 0) <= max_group]
        large = [i for i in range(len(pending)) if sizes.get(i, 0) > max_group]

        if small:
            targets = F.create_map(
                *[
                    x
                    for i in small
                    for x in (F.lit(i), F.array(*[F.lit(k - pending[i][3]) for k in pending[i][4]]))
                ]
            )
            w = Window.partitionBy("bid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
            picked = (
                tagged.where(F.col("bid").isin(small))
                .withColumn("upto", F.sum("w").over(w))
                .withColumn("ks", F.element_at(targets, F.col("bid")))
                .withColumn(
                    "hit",
                    F.filter("ks", lambda k: (k >= F.col("upto") - F.col("w")) & (k < F.col("upto"))),
                )
                .where(F.size("hit") > 0)
                .select("bid", "v", "hit")
                .collect()
            )
            for row in picked:
                name, base = pending[row["bid"]][0], pending[row["bid"]][3]
                for k in row["hit"]:
                    found[(name, int(k) + base)] = float(row["v"])

        next_pending = []
        if large:
            big = tagged.where(F.col("bid").isin(large))
            grid = [j / fanout for j in range(1, fanout)]
            cuts = {
                r["bid"]: r["s"]
                for r in big.groupBy("bid")
                .agg(F.percentile_approx("v", grid, APPROX_ACCURACY * 10).alias("s"))
                .collect()
            }
            for i in large:
                name, lo, hi, base, wanted = pending[i]
                splitters = sorted({s for s in cuts[i] if lo < s < hi})
                if not splitters:
                    raise RuntimeError("could not split a bracket of quantile candidates")
                counts = {
                    r["slice"]: r["n"]
                    for r in big.where(F.col("bid") == i)
                    .withColumn("slice", _slice_index(splitters))
                    .groupBy("slice")
                    .agg(F.sum("w").alias("n"))
                    .collect()
                }
                edges = [lo, *splitters, hi]
                start = base
                for j in range(len(edges) - 1):
                    n = counts.get(j, 0)
                    inside = [k for k in wanted if start <= k < start + n]
                    if inside:
                        next_pending.append((name, edges[j], edges[j + 1], start, inside))
                    start += n
        pending = next_pending
    return found


def interpolate(lo: float, hi: float, frac: float) -> float:
    return lo + frac * (hi - lo)


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str] | dict[str, Column],
    probs: Sequence[float],
    weight: str | None = None,
    max_group: int = DEFAULT_MAX_GROUP,
    fanout: int = DEFAULT_FANOUT,
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column at each probability.

    Nulls and NaN are ignored; a column without values gives None.  Returns a
    small driver-side dict; see :func:`quantile_frame` for a DataFrame.
    """
    names = list(named_columns(columns))
    weights = value_weights(df, columns, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = weights.groupBy("name").agg(F.sum("w").alias("n"), F.count("*").alias("d")).collect()
        totals = {r["name"]: r["n"] for r in counted}
        distinct = {r["name"]: r["d"] for r in counted}
        ranks: dict[str, set[int]] = {}
        for c in names:
            n = totals.get(c, 0)
            if n:
                for p in probs:
                    h = (n - 1) * float(p)
                    ranks.setdefault(c, set()).update({math.floor(h), math.ceil(h)})
        stats = order_statistics(weights, ranks, max_group, fanout, distinct)
    finally:
        weights.unpersist()
    out: dict[str, list[float | None]] = {}
    for c in names:
        n = totals.get(c, 0)
        vals: list[float | None] = []
        for p in probs:
            if not n:
                vals.append(None)
                continue
            h = (n - 1) * float(p)
            lo, hi = math.floor(h), math.ceil(h)
            vals.append(interpolate(stats[(c, lo)], stats[(c, hi)], h - lo))
        out[c] = vals
    return out


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str] | dict[str, Column],
    probs: Sequence[float],
    accuracy: int = APPROX_ACCURACY,
) -> dict[str, list[float | None]]:
    """Approximate quantiles, interpolated between neighbouring values as the exact ones are.

    Two light passes: one counts the values of each column, the other takes
    ``percentile_approx`` at the two ranks around each quantile. The rank error
    is at most n/accuracy, so few values give exact results. Nulls and NaN are
    ignored; a column without values gives None.
    """
    named = {name: F.when(_valid(e.cast("double")), e.cast("double")) for name, e in named_columns(columns).items()}
    sizes = df.agg(*[F.count(e).alias(f"n{i}") for i, e in enumerate(named.values())]).first()
    places = {name: [p * (n - 1) for p in probs] for name, n in zip(named, sizes) if n}
    if not places:
        return {name: [None] * len(probs) for name in named}
    sizes = dict(zip(named, sizes))
    aggs = []
    for name, at in places.items():
        ranks = [min(int(place) + k, sizes[name] - 1) for place in at for k in (0, 1)]
        aggs.append(F.percentile_approx(named[name], [(rank + 0.5) / sizes[name] for rank in ranks], accuracy))
    around = dict(zip(places, df.agg(*aggs).first()))
    return {
        name: [low + (at - int(at)) * (high - low) for at, low, high in zip(places[name], around[name][::2], around[name][1::2])]
        if name in places
        else [None] * len(probs)
        for name in named
    }


def quantile_frame(spark, values: dict[str, list[float | None]], probs: Sequence[float]) -> DataFrame:
    """(column, p, value) rows from a quantile result."""
    rows = [(c, float(p), v) for c, vs in values.items() for p, v in zip(probs, vs)]
    return spark.createDataFrame(rows, "column string, p double, value double")
