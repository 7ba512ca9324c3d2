"""Null-safe column helpers: NaN cleaning, "latest wins" orderings, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL so comparisons and aggregates skip it."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def latest_ordering(time_col: str | Column, value_col: str | Column) -> Column:
    """Ordering key for "the latest delivery wins, ties to the larger value, null lowest".

    Use it as the ordering argument of ``max_by``; struct fields compare left
    to right, and the not-null flag ranks a null value below any number.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    v = F.col(value_col) if isinstance(value_col, str) else value_col
    return F.struct(t.alias("t"), v.isNotNull().alias("nn"), v.alias("v"))


def pct_change(new: Column, base: Column, absolute_base: bool = False) -> Column:
    """100 * (new - base) / base (or / abs(base)); NULL on a zero or NULL base."""
    den = F.abs(base) if absolute_base else base
    return F.try_divide((new - base) * F.lit(100.0), den)


def clip(c: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip that keeps NULL as NULL (``least``/``greatest`` would replace it)."""
    out = c
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(float(upper))).otherwise(out)
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(float(lower))).otherwise(out)
    return out
