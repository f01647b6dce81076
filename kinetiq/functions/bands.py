"""Interval bands: the first matching band gives the value, anything else the default."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """An interval of the input and the value it maps to; None is an open end."""

    value: object
    low: float | None = None
    high: float | None = None
    low_closed: bool = True
    high_closed: bool = True

    def test(self, c: Column) -> Column:
        cond = F.lit(True)
        if self.low is not None:
            cond = cond & ((c >= self.low) if self.low_closed else (c > self.low))
        if self.high is not None:
            cond = cond & ((c <= self.high) if self.high_closed else (c < self.high))
        return cond


def below(x: float, value: object) -> Band:
    return Band(value, high=x, high_closed=False)


def at_most(x: float, value: object) -> Band:
    return Band(value, high=x)


def above(x: float, value: object) -> Band:
    return Band(value, low=x, low_closed=False)


def at_least(x: float, value: object) -> Band:
    return Band(value, low=x)


def between(lo: float, hi: float, value: object) -> Band:
    return Band(value, low=lo, high=hi)


def band(c: Column, bands: list[Band] | tuple[Band, ...], default: object) -> Column:
    """CASE WHEN chain over the bands in order; NULL input falls through to the default."""
    expr = None
    for b in bands:
        cond = b.test(c)
        expr = F.when(cond, F.lit(b.value)) if expr is None else expr.when(cond, F.lit(b.value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
