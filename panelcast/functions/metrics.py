"""Aggregate column builders for forecast error and association.

Each returns an aggregate ``Column`` usable under any ``groupBy``; rows where
the actual or the prediction is NULL should be filtered by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rmse(y: str | Column, p: str | Column) -> Column:
    return F.sqrt(F.avg(F.pow(_c(y) - _c(p), 2)))


def mae(y: str | Column, p: str | Column) -> Column:
    return F.avg(F.abs(_c(y) - _c(p)))


def is_constant(x: str | Column) -> Column:
    """Whether all non-null values of the group are equal.

    Merging partial variances can leave a tiny rest for equal values, so a
    variance of exactly 0 is no test for this.
    """
    return F.min(_c(x)) == F.max(_c(x))


def r2(y: str | Column, p: str | Column) -> Column:
    """1 - SSres/SStot; 0.0 when all actuals are equal; may be negative.

    SStot = n * var_pop(y) keeps the one-pass, numerically stable variance.
    """
    ss_res = F.sum(F.pow(_c(y) - _c(p), 2))
    ss_tot = F.var_pop(_c(y)) * F.count(_c(y))
    return F.when(is_constant(y), F.lit(0.0)).otherwise(F.lit(1.0) - F.try_divide(ss_res, ss_tot))


def mape(y: str | Column, p: str | Column) -> Column:
    """100 * mean |(y - p) / y| over rows with y != 0; 0.0 when there are none."""
    ratio = F.when(_c(y) != 0, F.abs((_c(y) - _c(p)) / _c(y)))
    return F.coalesce(F.avg(ratio) * F.lit(100.0), F.lit(0.0))


def tolerance_accuracy(y: str | Column, p: str | Column, tolerance: float = 0.1) -> Column:
    """Percent of rows with |y - p| <= tolerance * |y|."""
    hit = F.abs(_c(y) - _c(p)) <= F.abs(_c(y)) * F.lit(tolerance)
    return F.avg(hit.cast("double")) * F.lit(100.0)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    NULL with fewer than two rows or when either side is constant, where the
    built-in ``corr`` would divide by zero.
    """
    xc, yc = _c(x), _c(y)
    both = xc.isNotNull() & yc.isNotNull()
    xm = F.when(both, xc)
    ym = F.when(both, yc)
    cov = F.covar_pop(xm, ym)
    vx = F.var_pop(xm)
    vy = F.var_pop(ym)
    corr = F.try_divide(cov, F.sqrt(vx * vy))
    return F.when((F.count(xm) >= 2) & ~is_constant(xm) & ~is_constant(ym), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
