"""Business-time expressions.

Event times arrive as epoch milliseconds (behaviour log), epoch seconds
(change envelope) or local text ``yyyy-MM-dd HH:mm:ss``.  A business day is
the calendar date at a fixed UTC offset (``+08:00`` by default).  All
expressions use integer arithmetic or explicit offsets, so results do not
depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_OFFSET = "+08:00"
DAY_MS = 86_400_000


def _offset_ms(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3_600_000 + int(minutes) * 60_000)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_date(ts_ms, offset: str = BUSINESS_OFFSET) -> Column:
    """Business day (DATE) of an epoch-millisecond column."""
    shifted = _col(ts_ms) + F.lit(_offset_ms(offset))
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY_MS)).cast("int"))


def business_date_of_seconds(ts_s, offset: str = BUSINESS_OFFSET) -> Column:
    """Business day (DATE) of an epoch-second column."""
    return business_date(_col(ts_s) * F.lit(1000), offset)


def seconds_to_millis(ts_s) -> Column:
    return _col(ts_s) * F.lit(1000)


def local_text_to_millis(text, offset: str = BUSINESS_OFFSET,
                         pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch ms of local text at ``offset``; null when the text does not parse."""
    stamped = F.concat(_col(text), F.lit(" " + offset))
    parsed = F.try_to_timestamp(stamped, F.lit(pattern + " XXX"))
    return F.unix_millis(parsed)


def local_text_to_date(text, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The date part of local text, null when it does not parse."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit(pattern)))


def format_ts(ts_ms, offset: str = BUSINESS_OFFSET) -> Column:
    """Epoch ms as local ``yyyy-MM-dd HH:mm:ss`` text at ``offset``.

    Built from integer date and time-of-day parts, so the text does not
    depend on the session time zone.
    """
    shifted = _col(ts_ms) + F.lit(_offset_ms(offset))
    day = F.date_from_unix_date(F.floor(shifted / F.lit(DAY_MS)).cast("int"))
    secs = F.floor(F.pmod(shifted, F.lit(DAY_MS)) / F.lit(1000)).cast("int")
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"), F.floor(secs / 3600).cast("int"),
                           F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))


def format_date(ts_ms, offset: str = BUSINESS_OFFSET) -> Column:
    """Epoch ms as the local ``yyyy-MM-dd`` business-day text."""
    return business_date(ts_ms, offset).cast("string")


def window_start_ms(ts_ms, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms``."""
    c = _col(ts_ms)
    return c - F.pmod(c, F.lit(size_ms))


def millis_to_timestamp(ms) -> Column:
    return F.timestamp_millis(_col(ms))
