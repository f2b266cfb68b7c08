"""Money arithmetic with the reconciliation's NULL and zero rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_at_zero(x: Column) -> Column:
    """0 when x is negative, else x; NULL stays NULL (greatest() would give 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def round2(x: Column) -> Column:
    """Round to cents, ties away from zero on the shortest decimal form."""
    return F.round(x, 2)
