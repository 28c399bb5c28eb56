"""Multiset comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

REL, ABS = 1e-9, 1e-9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=ABS)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, other_rows, columns) -> None:
    """Rows must match as multisets (order ignored); floats agree to a relative 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs other {len(b)}"
    exact = Counter(a) == Counter(b)
    if exact:
        return
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(columns, x, y):
            assert _close(u, v), f"row {i} column {c}: spark {u!r} vs other {v!r}\n spark {x}\n other {y}"
