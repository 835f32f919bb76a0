"""Row-multiset comparison with a float tolerance, for Spark versus DuckDB results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(_norm(x))) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    return a == b


def assert_same_rows(actual, expected, tol: float = 1e-6, label: str = ""):
    """Both are lists of tuples in the same column order; order of rows is ignored."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    bad = []
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_close(x, y, tol) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
            if len(bad) >= 5:
                break
    assert not bad, f"{label}: {len(bad)}+ mismatching rows, e.g. {bad[:3]}"
