"""Exact decimal arithmetic helpers.

Means are computed from exact decimal sums and rounded once, half away from
zero, so results do not drift with the order in which partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotgrid.functions.checked import checked_decimal


def exact_mean(total: Column, count: Column, scale: int, precision: int = 10) -> Column:
    """``total / count`` rounded half away from zero; NULL when count is 0.

    Decimal division keeps 20 fractional digits, far more than the final
    scale, so the single rounding step decides the last digit.  A mean too
    large for the type raises, whatever the ANSI setting.
    """
    return checked_decimal(F.try_divide(total, count), precision, scale, "mean")


def mean_of(col: Column | str, scale: int = 4, precision: int = 10) -> Column:
    """Aggregate: exact mean of a decimal column, NULLs ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_mean(F.sum(c), F.count(c), scale, precision)


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal text to DECIMAL(precision, scale), rounded half away from zero.

    Empty or non-numeric text, and values that do not fit, give NULL.
    """
    return text.try_cast(f"decimal({precision},{scale})")
