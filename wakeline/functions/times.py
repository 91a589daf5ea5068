"""Epoch millisecond arithmetic, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Timestamps in raw records have at most 13 digits, so they span fewer than 116,000 days.
MAX_TIME_MS = 10**13 - 1
MAX_DAYS = MAX_TIME_MS // DAY_MS + 1

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def floor_to_window(ms_expr: str, width_ms: int) -> str:
    """Return SQL for the start of the epoch-aligned window of ``width_ms`` that contains ``ms_expr``."""
    return f"({ms_expr} - pmod({ms_expr}, {width_ms}))"


def to_utc_date(ms_expr: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(CAST({floor_to_window(ms_expr, DAY_MS)} DIV {DAY_MS} AS INT))"


def parse_epoch_ms(text_expr: str) -> str:
    """Return SQL that parses a string of 1 to 13 digits as epoch milliseconds, yielding null for other input."""
    return rf"CASE WHEN {text_expr} RLIKE r'\A[0-9]{{1,13}}\z' THEN try_cast({text_expr} AS BIGINT) END"


def date_array(days: Iterable[date]) -> str:
    """Return a SQL array literal of the given dates."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in days)
    return f"CAST(array({literals}) AS ARRAY<DATE>)"
