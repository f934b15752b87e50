"""Tolerant casts for text payloads (ANSI mode raises on bad casts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c) -> Column:
    """Text read as an integer; null when it is not one."""
    return _col(c).try_cast("bigint")


def to_decimal(c, precision: int = 16, scale: int = 2) -> Column:
    """Text read as a decimal; null when it is not one."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def amount(c) -> Column:
    """A money value as decimal(16,2), null read as 0 (for sums)."""
    return F.coalesce(to_decimal(c), F.lit(0).cast("decimal(16,2)"))
