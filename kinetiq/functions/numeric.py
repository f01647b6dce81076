"""Numeric helpers: NaN handling, exact rounding, means and display text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of the one-repetition maximum lifted in a set of 1 to 15 repetitions
# (index 0 is one repetition).
ONE_RM_SHARES = (
    "1.00", "0.95", "0.93", "0.90", "0.87", "0.85", "0.83", "0.80",
    "0.77", "0.75", "0.73", "0.70", "0.68", "0.65", "0.63",
)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that range rules cannot pass it (NaN >= 0 is true in Spark)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def as_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half up to `scale` decimals; NULL when the value does not fit."""
    return c.try_cast(f"decimal({precision},{scale})")


def mean_of(c: Column) -> Column:
    """Mean of the non-NULL values as a double, NULL for none.

    Decimals are summed exactly and divided once, so the result does not depend
    on row order or partitioning.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def one_rm_share(reps: Column) -> Column:
    """Share of the one-rep maximum for 1 to 15 reps as decimal(5,4); NULL otherwise."""
    shares = F.array(*[F.lit(Decimal(s)).cast("decimal(5,4)") for s in ONE_RM_SHARES])
    return F.get(shares, reps.cast("int") - 1)


def display_value(c: Column) -> Column:
    """A number rounded half up to 4 decimals and written with exactly 4 decimals."""
    return c.cast("double").try_cast("decimal(38,4)").cast("string")
