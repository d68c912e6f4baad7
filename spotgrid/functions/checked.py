"""Casts that fail loudly.

A stored value that does not fit its column is an error, whatever the
session's ANSI setting: these casts raise instead of writing NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_decimal(col: Column, precision: int, scale: int, name: str) -> Column:
    rounded = F.round(col, scale)
    limit = F.lit(10 ** (precision - scale))
    return F.when(
        rounded.isNotNull() & (F.abs(rounded) >= limit),
        F.raise_error(F.lit(f"{name} does not fit DECIMAL({precision},{scale})")),
    ).otherwise(rounded.cast(f"decimal({precision},{scale})"))
