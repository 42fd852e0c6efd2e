"""Newton minimisation of a few parameters whose objective is a Spark job.

Model fits here have three or four parameters and an objective that sums
over every customer.  A pass over the data is the expensive unit, so each
pass evaluates a whole batch of parameter points at once: the trial steps of
a line search and, for each, the nearby points whose gradients give a
finite-difference Hessian.  Newton steps then converge in a handful of
passes.  The driver keeps only the parameter vectors, the way MLlib's own
estimators drive their optimisers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FLAT_STEPS = 6


class StagedProjection:
    """A fixed sequence of projections, built once and applied to many inputs.

    Building a large Column expression costs one call into the JVM per
    operator; an iterative fit builds its expressions once and reuses them
    at every pass.
    """

    def __init__(self, stages: list[list[Column]]):
        self.stages = stages

    def __call__(self, df: DataFrame) -> DataFrame:
        for cols in self.stages:
            df = df.select(*cols)
        return df


def evaluate_points(
    data: DataFrame,
    names: Sequence[str],
    points: np.ndarray,
    sums: list[Column],
    terms: StagedProjection,
) -> list:
    """Aggregate ``sums`` over ``data`` at every parameter point, in one pass.

    The batch of points (a line search's trial steps and their neighbours,
    a few dozen at most, never growing with the data) is one array literal;
    ``inline`` pairs each data row with each point inside the same task, with
    no join and no exchange before the aggregate.  An array literal is passed
    to generated code by reference, so every pass reuses the same compiled
    code.  Returns one row of sums per point, in order.
    """
    batch = F.array(
        *[
            F.struct(
                F.lit(i).alias("point_id"),
                *[F.lit(float(v)).alias(f"param_{k}") for k, v in zip(names, p)],
            )
            for i, p in enumerate(points)
        ]
    )
    expanded = data.select("*", F.inline(batch))
    result = terms(expanded).groupBy("point_id").agg(*sums).collect()
    by_id = {r["point_id"]: r for r in result}
    return [by_id[i] for i in range(len(points))]


@dataclass
class OptimumResult:
    x: np.ndarray
    value: float
    gradient: np.ndarray
    iterations: int
    passes: int
    converged: bool


def _newton_direction(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    h = 0.5 * (h + h.T)
    if not np.all(np.isfinite(h)):
        return -g
    vals, vecs = np.linalg.eigh(h)
    floor = max(1e-8, 1e-6 * float(np.max(np.abs(vals))))
    vals = np.maximum(np.abs(vals), floor)
    return -(vecs @ ((vecs.T @ g) / vals))


def minimize_newton(
    fun_grads: Callable[[np.ndarray], list[tuple[float, np.ndarray]]],
    x0: np.ndarray,
    gtol: float = 1e-10,
    max_iter: int = 100,
    max_step: float = 3.0,
    fd_step: float = 1e-6,
    trial_steps: Sequence[float] = (1.0, 0.5, 0.25, 0.0625),
) -> OptimumResult:
    """Damped Newton with a finite-difference Hessian and a batched line search.

    ``fun_grads`` maps a batch of points (rows) to their objective values
    and gradients.  Each pass evaluates every trial step together with its
    coordinate neighbours at distance ``fd_step``, so an accepted point
    arrives with its Hessian.  When the objective stays flat over
    ``FLAT_STEPS`` steps while the gradient does not vanish, a parameter is
    running towards zero or infinity: the search ends unconverged.  ``max_step`` caps the step length, which keeps
    a fit on data without an interior optimum from running away.
    """
    x = np.asarray(x0, dtype=float)
    n = x.size
    eye = np.eye(n)

    def batch(centres: list[np.ndarray]):
        pts = []
        for c in centres:
            pts.append(c)
            pts.extend(c + fd_step * eye[i] for i in range(n))
        values = fun_grads(np.array(pts))
        out = []
        for k in range(len(centres)):
            f0, g0 = values[k * (n + 1)]
            hess = np.empty((n, n))
            for i in range(n):
                hess[:, i] = (values[k * (n + 1) + 1 + i][1] - g0) / fd_step
            out.append((f0, g0, 0.5 * (hess + hess.T)))
        return out

    passes = 1
    f, g, h = batch([x])[0]
    converged = False
    flat_steps = 0
    it = 0
    for it in range(1, max_iter + 1):
        if not (np.isfinite(f) and np.all(np.isfinite(g))):
            break
        if np.max(np.abs(g)) < gtol:
            converged = True
            break
        d = _newton_direction(g, h)
        norm = np.linalg.norm(d)
        if norm > max_step:
            d *= max_step / norm
        accepted = None
        scale = 1.0
        for _ in range(8):
            steps = [scale * s for s in trial_steps]
            results = batch([x + s * d for s in steps])
            passes += 1
            for s, (f_new, g_new, h_new) in zip(steps, results):
                if np.isfinite(f_new) and f_new <= f + 1e-4 * s * float(g @ d):
                    accepted = (s, f_new, g_new, h_new)
                    break
            if accepted:
                break
            scale *= trial_steps[-1] / 2.0
        if accepted is None:
            converged = bool(np.max(np.abs(g)) < 1e-6)
            break
        s, f_new, g_new, h_new = accepted
        x = x + s * d
        flat_steps = flat_steps + 1 if abs(f - f_new) <= 1e-10 * max(1.0, abs(f)) else 0
        flat = abs(f - f_new) <= 1e-15 * max(1.0, abs(f))
        f, g, h = f_new, g_new, h_new
        if flat and np.max(np.abs(g)) < 1e-7:
            converged = True
            break
        if flat_steps >= FLAT_STEPS:
            converged = bool(np.max(np.abs(g)) < 1e-7)
            break
    return OptimumResult(x, float(f), g, it, passes, converged)
