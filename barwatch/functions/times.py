"""SQL expressions for TIMESTAMP_NTZ values, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss with up to six fractional digits.
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"


def timestamp_literal(value: datetime) -> str:
    """Format a Python datetime as a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"


def iso_timestamp(text: str) -> str:
    """Parse an ISO date or datetime as a timestamp; null for other formats and invalid dates."""
    return f"IF({text} RLIKE r'{_ISO_TIME}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def micros_between(start: str, end: str) -> str:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)"


def floor_minutes(timestamp: str, minutes: int) -> str:
    """Floor ``timestamp`` to the start of its ``minutes``-long bucket, aligned to midnight."""
    offset_minutes = (
        f"(hour({timestamp}) * 60 + minute({timestamp})) DIV {minutes} * {minutes}"
    )
    return f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, int({offset_minutes}))"


def start_of_week(timestamp: str) -> str:
    """Return the date of the Monday on or before ``timestamp``."""
    return f"date_sub(CAST({timestamp} AS DATE), weekday({timestamp}))"


def format_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return f"substring_index(CAST({timestamp} AS STRING), '.', 1)"
