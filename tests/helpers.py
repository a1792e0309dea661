"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_bag(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def assert_same_rows(actual, expected, cols):
    """Same multiset of rows over ``cols``; shows a few differences on failure."""
    a = as_bag([r.asDict(recursive=True) if hasattr(r, "asDict") else r for r in actual], cols)
    e = as_bag(expected, cols)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"rows differ\nmissing: {missing}\nextra: {extra}\n"
                             f"sizes actual={sum(a.values())} expected={sum(e.values())}")
