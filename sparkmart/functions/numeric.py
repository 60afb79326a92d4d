"""Numeric column helpers with the SQL semantics the reports are defined by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_avg(c: ColumnOrName) -> Column:
    """Aggregate: mean of integers truncated toward zero (sum div count), NULL when no value.

    This is the integer ``AVG`` the reports are defined by; it is exact for sums below 2^53.
    """
    x = _col(c)
    return F.try_divide(F.sum(x), F.count(x)).cast("int")


def round_half_up(c: ColumnOrName, scale: int = 0) -> Column:
    """Round half away from zero (``F.round``; ``F.bround`` would round half to even)."""
    return F.round(_col(c), scale)


def clamp_min(c: ColumnOrName, lo) -> Column:
    """Raise values below ``lo`` to ``lo``; NULL stays NULL (``greatest`` would replace it)."""
    x = _col(c)
    return F.when(x < F.lit(lo), F.lit(lo)).otherwise(x)


def safe_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(_col(a), _col(b))


def percent_2dp(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """100 * part / whole for non-negative counts, rounded half up to 2 places, exactly.

    Integer arithmetic: round(10000 * part / whole) = (20000 * part + whole) div (2 * whole).
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    scaled = F.floor(F.try_divide(p * F.lit(20000) + w, w * F.lit(2)))
    return (scaled.cast("decimal(20,0)") / F.lit(100)).cast("decimal(7,2)")
