"""Order-free comparison of result rows with a relative tolerance for doubles."""

from __future__ import annotations

import math


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, key_columns: int | None = None):
    """Rows equal as multisets; ``key_columns`` sorts by the leading key only."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if key_columns:
        def sort(r):
            return _key(r[:key_columns])

    else:
        sort = _key
    for got, want in zip(sorted(map(tuple, actual), key=sort), sorted(map(tuple, expected), key=sort)):
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert same_value(g, w, rel), f"{got} != {want}"
