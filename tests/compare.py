"""Order-insensitive comparison of query results, tolerant of float rounding."""

from __future__ import annotations

import math
from decimal import Decimal


def _is_float(v) -> bool:
    return isinstance(v, float)


def _key(row):
    return tuple((0, "") if v is None or _is_float(v) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_float(a) or _is_float(b):
        if isinstance(a, Decimal) or isinstance(b, Decimal):
            a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets; float columns compared with a relative tolerance of 1e-9."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
