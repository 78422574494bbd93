"""Null- and zero-safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when b is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(_col(a), _col(b))


def replace_zero_divisor(a: Column | str, b: Column | str) -> Column:
    """a / b where a divisor equal to 0 is replaced by 1."""
    b = _col(b)
    return _col(a) / F.when(b == 0, F.lit(1.0)).otherwise(b)


def sum_or_zero(c: Column | str) -> Column:
    """Aggregate sum that is 0, not NULL, over no non-null value."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))
