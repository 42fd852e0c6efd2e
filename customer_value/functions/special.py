"""Special functions as Spark Column expressions.

Spark SQL has no log-gamma.  It is built here from elementary functions so
that likelihoods evaluate inside whole-stage codegen, with no Python in the
per-row path.

For an argument below 8 the recurrence
``lnG(z) = lnG(z + 8) - ln(z (z+1) ... (z+7))`` shifts it up; at 8 or more the
asymptotic (Stirling) series is accurate to about 1e-13.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SHIFT = 8
HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _as_col(x: Column | float) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _stirling_lgamma(w: Column) -> Column:
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (
        F.lit(1.0 / 12.0)
        - inv2
        * (
            F.lit(1.0 / 360.0)
            - inv2 * (F.lit(1.0 / 1260.0) - inv2 * (F.lit(1.0 / 1680.0) - inv2 * F.lit(1.0 / 1188.0)))
        )
    )
    return (w - 0.5) * F.log(w) - w + F.lit(HALF_LOG_2PI) + series


def lgamma(z: Column | float) -> Column:
    """Natural log of the gamma function for z > 0."""
    z = _as_col(z)
    product = z
    for i in range(1, SHIFT):
        product = product * (z + i)
    shifted = _stirling_lgamma(z + SHIFT) - F.log(product)
    return F.when(z >= SHIFT, _stirling_lgamma(z)).otherwise(shifted)


def logaddexp(x: Column, y: Column) -> Column:
    """ln(e^x + e^y) without overflow."""
    m = F.greatest(x, y)
    return m + F.log(F.exp(x - m) + F.exp(y - m))
