"""Column expressions shared by the jobs."""

from tillstream.functions.time import (
    BUSINESS_OFFSET, business_date, business_date_of_seconds, format_date, format_ts, local_text_to_date,
    local_text_to_millis, millis_to_timestamp, seconds_to_millis, window_start_ms,
)
from tillstream.functions.values import amount, to_decimal, to_long

__all__ = [
    "BUSINESS_OFFSET", "business_date", "business_date_of_seconds", "format_date", "format_ts",
    "local_text_to_date",
    "local_text_to_millis", "millis_to_timestamp", "seconds_to_millis", "window_start_ms",
    "amount", "to_decimal", "to_long",
]
